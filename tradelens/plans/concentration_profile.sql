SELECT side, country, h AS hhi, 1 / h AS n_equivalent,
       CASE WHEN h IS NULL THEN NULL WHEN h < 0.15 THEN 'low' WHEN h < 0.25 THEN 'moderate' ELSE 'high' END AS band,
       n AS n_products
FROM (SELECT side, country, SUM(value * value) / (SUM(value) * SUM(value)) AS h, count(*) AS n
      FROM (SELECT side, country, substr(hs6, 1, 2) AS product, SUM(value) AS value
            FROM sides GROUP BY ALL HAVING SUM(value) > 0)
      GROUP BY ALL)
