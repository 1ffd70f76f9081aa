WITH y AS (SELECT year, SUM(COALESCE(value, 0)) AS value FROM fact GROUP BY year),
p AS (SELECT * FROM y WHERE value > 0),
g AS (SELECT CASE WHEN count(year) >= 2 THEN
                 (pow(arg_max(value, year) / arg_min(value, year), 1.0 / (max(year) - min(year))) - 1) * 100
             END AS cagr_pct FROM p),
n AS (SELECT count(*) AS n FROM members)
SELECT COALESCE((SELECT SUM(value) FROM y), 0) AS total, (SELECT cagr_pct FROM g) AS cagr_pct,
       (SELECT count(*) FROM (SELECT DISTINCT exporter, importer FROM fact)) AS active_pairs,
       (SELECT CAST(n * (n - 1) AS BIGINT) FROM n) AS possible_pairs
