SELECT exporter, importer, CAST(rk AS INTEGER) AS rank, r.product, value, l.label
FROM (SELECT *, row_number() OVER (PARTITION BY exporter, importer ORDER BY value DESC, product) AS rk
      FROM (SELECT exporter, importer, substr(hs6, 1, 2) AS product, SUM(COALESCE(value, 0)) AS value
            FROM fact WHERE exporter <> importer GROUP BY ALL)
      WHERE value > 0) r
LEFT JOIN hs2_labels l ON l.product = r.product
WHERE rk <= 15
