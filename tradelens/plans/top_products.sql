SELECT side, country, CAST(rk AS INTEGER) AS rank, r.product, value, l.label
FROM (SELECT *, row_number() OVER (PARTITION BY side, country ORDER BY value DESC, product) AS rk
      FROM (SELECT side, country, substr(hs6, 1, 2) AS product, SUM(value) AS value FROM sides GROUP BY ALL)
      WHERE value > 0) r
LEFT JOIN hs2_labels l ON l.product = r.product
WHERE rk <= 20
