SELECT year, exporter, importer, substr(hs6, 1, 2) AS product, SUM(COALESCE(value, 0)) AS value
FROM fact GROUP BY ALL HAVING SUM(COALESCE(value, 0)) > 0
