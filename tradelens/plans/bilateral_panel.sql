WITH s AS (SELECT a, b, year, SUM(CASE WHEN direction = 'a_to_b' THEN COALESCE(value, 0) ELSE 0 END) AS v_ab,
                  SUM(CASE WHEN direction = 'b_to_a' THEN COALESCE(value, 0) ELSE 0 END) AS v_ba
           FROM pairs GROUP BY ALL)
SELECT s.a, s.b, s.year, s.v_ab, s.v_ba, s.v_ab - s.v_ba AS balance, g.gl AS gl_hs6
FROM s LEFT JOIN gl_aggregate g ON g.level = 'hs6' AND g.country = s.a AND g.market = s.b AND g.year = s.year
