WITH years AS (SELECT DISTINCT year FROM fact),
ranges AS (SELECT a.year AS first_year, b.year AS last_year FROM years a JOIN years b ON a.year <= b.year),
leveled AS (
    SELECT 'hs2' AS level, year, exporter, importer, 'ALL' AS chapter, substr(hs6, 1, 2) AS product, value
    FROM fact WHERE exporter <> importer
    UNION ALL
    SELECT 'hs6', year, exporter, importer, unnest([substr(hs6, 1, 2), 'ALL']), hs6, value
    FROM fact WHERE exporter <> importer
),
baskets AS (
    SELECT level, first_year, last_year, exporter, importer, chapter, product, SUM(COALESCE(value, 0)) AS value
    FROM leveled JOIN ranges ON year BETWEEN first_year AND last_year GROUP BY ALL HAVING SUM(COALESCE(value, 0)) > 0
)
SELECT level, first_year, last_year, exporter, importer, chapter,
       CAST(row_number() OVER (w ORDER BY round(value, 2) DESC, product) AS INTEGER) AS rank, product, value,
       value / SUM(value) OVER w * 100 AS share_pct, count(*) OVER w AS n_products
FROM baskets
WINDOW w AS (PARTITION BY level, first_year, last_year, exporter, importer, chapter)
QUALIFY rank <= 15
