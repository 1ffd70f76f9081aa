WITH s AS (SELECT exporter, substr(hs6, 1, 2) AS product, year, SUM(COALESCE(value, 0)) AS value FROM fact GROUP BY ALL),
p AS (SELECT * FROM s WHERE value > 0)
SELECT g.exporter, g.product, CAST(min(p.year) AS INTEGER) AS first_year, CAST(max(p.year) AS INTEGER) AS last_year,
       CASE WHEN count(p.year) >= 2 THEN
           (pow(arg_max(p.value, p.year) / arg_min(p.value, p.year), 1.0 / (max(p.year) - min(p.year))) - 1) * 100
       END AS cagr_pct
FROM (SELECT DISTINCT exporter, product FROM s) g
LEFT JOIN p ON p.exporter = g.exporter AND p.product = g.product
GROUP BY g.exporter, g.product
