WITH years AS (SELECT DISTINCT year FROM fact),
ranges AS (SELECT a.year AS first_year, b.year AS last_year FROM years a JOIN years b ON a.year <= b.year),
leveled AS (
    SELECT 'hs2' AS level, year, side, country, substr(hs6, 1, 2) AS product, value FROM sides
    UNION ALL SELECT 'hs6', year, side, country, hs6, value FROM sides
),
baskets AS (
    SELECT level, first_year, last_year, side, country, product, SUM(value) AS value
    FROM leveled JOIN ranges ON year BETWEEN first_year AND last_year GROUP BY ALL HAVING SUM(value) > 0
)
SELECT level, first_year, last_year, side, country,
       CAST(row_number() OVER (w ORDER BY round(value, 2) DESC, product) AS INTEGER) AS rank, product, value,
       value / SUM(value) OVER w * 100 AS share_pct, count(*) OVER w AS n_products,
       SUM(value * value) OVER w / pow(SUM(value) OVER w, 2) AS hhi
FROM baskets
WINDOW w AS (PARTITION BY level, first_year, last_year, side, country)
QUALIFY rank <= 20
