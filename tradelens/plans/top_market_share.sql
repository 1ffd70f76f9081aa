SELECT year, country, market, CAST(rk AS INTEGER) AS rank, product, share_pct, exported
FROM (SELECT *, row_number() OVER (PARTITION BY year, country, market ORDER BY share_pct DESC, product) AS rk
      FROM market_share WHERE share_pct IS NOT NULL)
WHERE rk <= 15
