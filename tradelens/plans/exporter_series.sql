SELECT year, exporter, SUM(COALESCE(value, 0)) AS value FROM fact GROUP BY ALL
