SELECT year, country, CAST(rk AS INTEGER) AS rank, product, rca,
       CASE WHEN rca >= 1 THEN 'advantage' ELSE 'no advantage' END AS status
FROM (SELECT *, row_number() OVER (PARTITION BY year, country ORDER BY rca DESC, product) AS rk
      FROM rca_hs2 WHERE rca IS NOT NULL AND x_share >= 0.005)
WHERE rk <= 15
