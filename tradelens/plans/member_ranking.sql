SELECT side, country, value,
       CAST(row_number() OVER (PARTITION BY side ORDER BY value DESC, country) AS INTEGER) AS rank
FROM (SELECT side, country, SUM(value) AS value FROM sides GROUP BY ALL)
