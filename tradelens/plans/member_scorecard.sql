WITH years AS (SELECT DISTINCT year FROM fact),
f AS (SELECT country AS iso3, year,
             SUM(CASE WHEN side = 'exporter' THEN value END) AS exports,
             SUM(CASE WHEN side = 'importer' THEN value END) AS imports
      FROM sides GROUP BY ALL),
h AS (SELECT exporter AS iso3, year, SUM(value * value) / (SUM(value) * SUM(value)) AS export_hhi
      FROM (SELECT year, exporter, substr(hs6, 1, 2) AS product, SUM(COALESCE(value, 0)) AS value
            FROM fact GROUP BY ALL HAVING SUM(COALESCE(value, 0)) > 0) GROUP BY ALL),
g AS (SELECT country AS iso3, year, gl AS gl_bloc FROM gl_aggregate WHERE level = 'hs2' AND market = 'BLOC'),
a AS (SELECT country AS iso3, year, count(*) FILTER (WHERE x_share >= 0.005 AND rca > 1) AS n_advantage
      FROM rca_hs2 GROUP BY ALL)
SELECT m.iso3, y.year, COALESCE(f.exports, 0) AS exports, COALESCE(f.imports, 0) AS imports,
       COALESCE(f.exports, 0) - COALESCE(f.imports, 0) AS balance, h.export_hhi, g.gl_bloc, a.n_advantage
FROM members m CROSS JOIN years y
LEFT JOIN f ON f.iso3 = m.iso3 AND f.year = y.year
LEFT JOIN h ON h.iso3 = m.iso3 AND h.year = y.year
LEFT JOIN g ON g.iso3 = m.iso3 AND g.year = y.year
LEFT JOIN a ON a.iso3 = m.iso3 AND a.year = y.year
