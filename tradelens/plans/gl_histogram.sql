WITH g AS (SELECT DISTINCT year, country, market FROM gl_hs2 WHERE gl IS NOT NULL),
b AS (SELECT * FROM (VALUES ('0-20'), ('20-40'), ('40-60'), ('60-80'), ('80-100')) AS t(bin)),
r AS (SELECT year, country, market,
             CASE WHEN gl <= 20 THEN '0-20' WHEN gl <= 40 THEN '20-40' WHEN gl <= 60 THEN '40-60'
                  WHEN gl <= 80 THEN '60-80' ELSE '80-100' END AS bin
      FROM gl_hs2 WHERE gl IS NOT NULL)
SELECT g.year, g.country, g.market, b.bin, count(r.bin) AS n_products
FROM g CROSS JOIN b
LEFT JOIN r ON r.year = g.year AND r.country = g.country AND r.market = g.market AND r.bin = b.bin
GROUP BY ALL
