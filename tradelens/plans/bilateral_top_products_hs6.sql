WITH labels AS (
    SELECT hs6 AS product, substr(hs6 || ' - ' || min(description), 1, 55) AS label
    FROM (SELECT CASE WHEN length(code) < 6 THEN lpad(code, 6, '0') ELSE code END AS hs6, description
          FROM product_codes) GROUP BY hs6)
SELECT exporter, importer, CAST(rk AS INTEGER) AS rank, r.product, value, l.label
FROM (SELECT *, row_number() OVER (PARTITION BY exporter, importer ORDER BY value DESC, product) AS rk
      FROM (SELECT exporter, importer, hs6 AS product, SUM(COALESCE(value, 0)) AS value
            FROM fact WHERE exporter <> importer GROUP BY ALL)
      WHERE value > 0) r
LEFT JOIN labels l ON l.product = r.product
WHERE rk <= 15
