WITH b AS (SELECT year, exporter, importer, hs6 AS product, SUM(COALESCE(value, 0)) AS value FROM fact GROUP BY ALL),
ex AS (SELECT b.year, k.country, k.market, b.product, SUM(b.value) AS exported
       FROM b JOIN markets k ON b.exporter = k.country AND b.importer = k.partner
       GROUP BY ALL HAVING SUM(b.value) > 0),
wi AS (SELECT year, importer, hs6 AS product, SUM(COALESCE(value, 0)) AS value FROM world_imports GROUP BY ALL),
sz AS (SELECT wi.year, k.country, k.market, wi.product, SUM(wi.value) AS market_imports
       FROM wi JOIN markets k ON wi.importer = k.partner GROUP BY ALL HAVING SUM(wi.value) > 0)
SELECT ex.year, ex.country, ex.market, ex.product, ex.exported, sz.market_imports,
       ex.exported / sz.market_imports * 100 AS share_pct
FROM ex LEFT JOIN sz USING (year, country, market, product)
