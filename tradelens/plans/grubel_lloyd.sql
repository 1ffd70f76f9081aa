SELECT year, country, market, product, x, m, gl FROM gl_hs2
