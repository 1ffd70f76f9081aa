WITH codes AS (SELECT DISTINCT hs6 FROM fact),
d6 AS (SELECT CASE WHEN length(code) < 6 THEN lpad(code, 6, '0') ELSE code END AS hs6, min(description) AS d
       FROM product_codes GROUP BY 1)
SELECT 'hs6' AS level, c.hs6 AS code, substr(c.hs6 || ' - ' || d6.d, 1, 55) AS label
FROM codes c LEFT JOIN d6 ON d6.hs6 = c.hs6
UNION ALL
SELECT 'hs2' AS level, c.code, l.label
FROM (SELECT DISTINCT substr(hs6, 1, 2) AS code FROM codes) c LEFT JOIN hs2_labels l ON l.product = c.code
