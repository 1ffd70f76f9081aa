SELECT 'exporter' AS side, year, exporter AS country, hs6, substr(hs6, 1, 2) AS hs2, value FROM world_exports
UNION ALL
SELECT 'importer' AS side, year, importer AS country, hs6, substr(hs6, 1, 2) AS hs2, value FROM world_imports
