WITH top AS (
    SELECT exporter, importer, product FROM (
        SELECT *, row_number() OVER (PARTITION BY exporter, importer ORDER BY value DESC, product) AS rk
        FROM (SELECT exporter, importer, substr(hs6, 1, 2) AS product, SUM(COALESCE(value, 0)) AS value
              FROM fact WHERE exporter <> importer GROUP BY ALL)
        WHERE value > 0) WHERE rk <= 5)
SELECT f.exporter, f.importer, substr(f.hs6, 1, 2) AS product, f.year, SUM(COALESCE(f.value, 0)) AS value
FROM fact f JOIN top t
  ON f.exporter = t.exporter AND f.importer = t.importer AND substr(f.hs6, 1, 2) = t.product
GROUP BY ALL
