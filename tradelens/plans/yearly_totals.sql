SELECT year, SUM(COALESCE(value, 0)) AS value FROM fact GROUP BY year
