SELECT a, b, year, direction, SUM(COALESCE(value, 0)) AS value FROM pairs GROUP BY ALL
