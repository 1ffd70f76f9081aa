WITH years AS (SELECT DISTINCT year FROM fact),
ranges AS (SELECT a.year AS first_year, b.year AS last_year FROM years a JOIN years b ON a.year <= b.year),
yearly AS (
    SELECT year, country AS iso3, SUM(CASE WHEN side = 'exporter' THEN value ELSE 0 END) AS x,
           SUM(CASE WHEN side = 'importer' THEN value ELSE 0 END) AS m
    FROM sides GROUP BY ALL
),
points AS (
    SELECT r.first_year, r.last_year, y.iso3, min(y.year) AS y0, max(y.year) AS y1, count(*) AS n,
           arg_min(x + m, y.year) AS v0, arg_max(x + m, y.year) AS v1
    FROM ranges r JOIN yearly y ON y.year BETWEEN r.first_year AND r.last_year WHERE x + m > 0 GROUP BY ALL
),
totals AS (
    SELECT r.first_year, r.last_year, y.iso3, SUM(x) AS exports, SUM(m) AS imports
    FROM ranges r JOIN yearly y ON y.year BETWEEN r.first_year AND r.last_year GROUP BY ALL
)
SELECT t.first_year, t.last_year, t.iso3, exports, imports, exports + imports AS turnover,
       (exports + imports) / NULLIF(SUM(exports + imports) OVER w, 0) * 100 AS share_pct,
       CASE WHEN p.n >= 2 THEN (pow(v1 / v0, 1.0 / (y1 - y0)) - 1) * 100 END AS cagr_pct,
       CAST(row_number() OVER (w ORDER BY round(exports, 2) DESC, t.iso3) AS INTEGER) AS export_rank,
       CAST(row_number() OVER (w ORDER BY round(imports, 2) DESC, t.iso3) AS INTEGER) AS import_rank
FROM totals t LEFT JOIN points p USING (first_year, last_year, iso3)
WINDOW w AS (PARTITION BY t.first_year, t.last_year)
