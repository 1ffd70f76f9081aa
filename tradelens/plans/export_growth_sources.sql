WITH cells AS (
    SELECT year, exporter_code, importer_code, hs6, SUM(COALESCE(value, 0)) AS v FROM flows GROUP BY ALL HAVING v > 0
),
own AS (
    SELECT c.year, m.iso3 AS exporter, c.importer_code, c.hs6, SUM(v) AS v
    FROM cells c JOIN member_codes m ON c.exporter_code = m.country_code GROUP BY ALL
),
w AS (SELECT year, SUM(v) AS v FROM cells GROUP BY ALL),
p AS (SELECT year, hs6, SUM(v) AS v FROM cells GROUP BY ALL),
k AS (SELECT year, hs6, importer_code, SUM(v) AS v FROM cells GROUP BY ALL),
effects AS (
    SELECT o.exporter, o.year + 1 AS year, o.v AS x0, w1.v / w0.v AS g, COALESCE(p1.v, 0) / p0.v AS p, COALESCE(k1.v, 0) / k0.v AS k
    FROM own o JOIN w w0 ON w0.year = o.year JOIN w w1 ON w1.year = o.year + 1
    JOIN p p0 ON p0.year = o.year AND p0.hs6 = o.hs6 LEFT JOIN p p1 ON p1.year = o.year + 1 AND p1.hs6 = o.hs6
    JOIN k k0 ON k0.year = o.year AND k0.hs6 = o.hs6 AND k0.importer_code = o.importer_code
    LEFT JOIN k k1 ON k1.year = o.year + 1 AND k1.hs6 = o.hs6 AND k1.importer_code = o.importer_code
),
later AS (SELECT exporter, year, SUM(v) AS x1 FROM own GROUP BY ALL)
SELECT exporter, year, x1 - SUM(x0) AS change, SUM(x0 * (g - 1)) AS world_effect, SUM(x0 * (p - g)) AS product_effect,
       SUM(x0 * (k - p)) AS market_effect, x1 - SUM(x0 * k) AS share_effect
FROM effects JOIN later USING (exporter, year) GROUP BY exporter, year, x1
