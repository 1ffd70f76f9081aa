WITH r AS (SELECT year, country, product, exported AS exported_world, rca FROM rca_hs2),
s AS (SELECT year, country, product, share_pct AS bloc_share_pct FROM market_share WHERE market = 'BLOC'),
g AS (SELECT year, country, product, gl AS gl_bloc FROM gl_hs2 WHERE market = 'BLOC'),
k AS (SELECT year, country, product FROM r UNION SELECT year, country, product FROM s
      UNION SELECT year, country, product FROM g)
SELECT k.year, k.country, k.product, r.exported_world, r.rca, s.bloc_share_pct, g.gl_bloc
FROM k LEFT JOIN r USING (year, country, product) LEFT JOIN s USING (year, country, product)
LEFT JOIN g USING (year, country, product)
