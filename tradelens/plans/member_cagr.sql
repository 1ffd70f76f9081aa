WITH s AS (SELECT country AS iso3, year, SUM(value) AS value FROM sides GROUP BY ALL),
p AS (SELECT * FROM s WHERE value > 0)
SELECT iso3, cagr_pct FROM (
    SELECT iso3,
           CASE WHEN count(year) >= 2 THEN
               (pow(arg_max(value, year) / arg_min(value, year), 1.0 / (max(year) - min(year))) - 1) * 100
           END AS cagr_pct
    FROM p GROUP BY iso3)
WHERE cagr_pct IS NOT NULL
