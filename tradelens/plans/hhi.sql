SELECT year, exporter, importer, h AS hhi,
       CASE WHEN h IS NULL THEN NULL WHEN h < 0.15 THEN 'low' WHEN h < 0.25 THEN 'moderate' ELSE 'high' END AS band
FROM (SELECT year, exporter, importer, SUM(value * value) / (SUM(value) * SUM(value)) AS h
      FROM (SELECT year, exporter, importer, substr(hs6, 1, 2) AS product, SUM(COALESCE(value, 0)) AS value
            FROM fact GROUP BY ALL HAVING SUM(COALESCE(value, 0)) > 0)
      GROUP BY ALL)
