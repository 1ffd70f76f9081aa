SELECT year, country, market, CAST(rk AS INTEGER) AS rank, product, gl
FROM (SELECT *, row_number() OVER (PARTITION BY year, country, market ORDER BY gl DESC, product) AS rk
      FROM (SELECT *, SUM(x + m) OVER (PARTITION BY year, country, market) AS total FROM gl_hs2)
      WHERE x + m >= total * 0.005)
WHERE rk <= 15
