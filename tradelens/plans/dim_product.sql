SELECT CASE WHEN length(code) < 6 THEN lpad(code, 6, '0') ELSE code END AS hs6, description AS desc_en
FROM product_codes
