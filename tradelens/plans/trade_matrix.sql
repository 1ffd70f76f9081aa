SELECT e.iso3 AS exporter, i.iso3 AS importer, t.value
FROM members e CROSS JOIN members i
LEFT JOIN (SELECT exporter, importer, SUM(COALESCE(value, 0)) AS value FROM fact GROUP BY ALL) t
  ON t.exporter = e.iso3 AND t.importer = i.iso3
