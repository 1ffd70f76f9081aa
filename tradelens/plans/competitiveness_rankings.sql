WITH exported AS (
    SELECT b.year, k.country, k.market, b.product, SUM(b.value) AS exported
    FROM gl_pairs_hs6 b JOIN markets k ON b.exporter = k.country AND b.importer = k.partner
    GROUP BY ALL HAVING SUM(b.value) > 0
),
sizes AS (
    SELECT w.year, k.country, k.market, w.hs6 AS product, SUM(w.value) AS size
    FROM world_imports w JOIN markets k ON w.importer = k.partner GROUP BY ALL HAVING SUM(w.value) > 0
),
x AS (SELECT year, exporter AS country, hs6 AS product, value AS x FROM world_exports WHERE value > 0),
w AS (SELECT year, hs6 AS product, value AS wv FROM world_totals WHERE value > 0),
rca_hs6 AS (
    SELECT x.year, x.country, x.product, x.x AS exported, x.x / SUM(x.x) OVER (PARTITION BY x.year, x.country) AS x_share,
           wv / wtot AS w_share
    FROM x LEFT JOIN w USING (year, product) LEFT JOIN (SELECT year, SUM(wv) AS wtot FROM w GROUP BY year) USING (year)
),
figures AS (
    SELECT 'hs2' AS level, 'market_share' AS indicator, year, country, market, product, share_pct AS figure, exported AS amount
    FROM market_share
    UNION ALL
    SELECT 'hs6', 'market_share', year, country, market, product, exported / size * 100, exported
    FROM exported LEFT JOIN sizes USING (year, country, market, product)
    UNION ALL
    SELECT 'hs2', 'rca', year, country, 'WLD', product, rca, exported FROM rca_hs2 WHERE x_share >= 0.005
    UNION ALL
    SELECT 'hs6', 'rca', year, country, 'WLD', product, x_share / w_share, exported FROM rca_hs6 WHERE x_share >= 0.005
    UNION ALL
    SELECT 'hs2', 'gl', year, country, market, product, gl, x + m FROM gl_hs2
    QUALIFY x + m >= 0.005 * SUM(x + m) OVER (PARTITION BY year, country, market)
    UNION ALL
    SELECT 'hs6', 'gl', year, country, market, product, gl, x + m FROM gl_hs6
    QUALIFY x + m >= 0.005 * SUM(x + m) OVER (PARTITION BY year, country, market)
)
SELECT level, indicator, year, country, market,
       CAST(row_number() OVER (PARTITION BY level, indicator, year, country, market
                               ORDER BY round(figure, 6) DESC, product) AS INTEGER) AS rank, product, figure, amount
FROM figures WHERE figure IS NOT NULL
QUALIFY rank <= 15
