WITH years AS (SELECT DISTINCT year FROM fact),
ranges AS (SELECT a.year AS first_year, b.year AS last_year FROM years a JOIN years b ON a.year <= b.year),
both_ways AS (
    SELECT a, b, unnest([substr(hs6, 1, 2), 'ALL']) AS chapter, year, direction, COALESCE(value, 0) AS value FROM pairs
),
totals AS (
    SELECT a, b, chapter, first_year, last_year,
           SUM(CASE WHEN direction = 'a_to_b' THEN value ELSE 0 END) AS v_ab,
           SUM(CASE WHEN direction = 'b_to_a' THEN value ELSE 0 END) AS v_ba
    FROM both_ways JOIN ranges ON year BETWEEN first_year AND last_year GROUP BY ALL
)
SELECT a, b, chapter, first_year, last_year, v_ab, v_ba, v_ab - v_ba AS balance,
       CASE WHEN v_ab >= v_ba THEN 'surplus' ELSE 'deficit' END AS status,
       CASE WHEN v_ab + v_ba > 0 THEN abs(v_ab - v_ba) / (v_ab + v_ba) * 100 END AS asymmetry_pct
FROM totals
