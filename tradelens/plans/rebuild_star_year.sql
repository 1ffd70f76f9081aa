SELECT 'fact_hs6' AS table_name, count(*) AS n_rows, SUM(COALESCE(value, 0)) AS total_value FROM fact WHERE year = 2019
UNION ALL SELECT 'world_exports', count(*), SUM(COALESCE(value, 0)) FROM world_exports WHERE year = 2019
UNION ALL SELECT 'world_imports', count(*), SUM(COALESCE(value, 0)) FROM world_imports WHERE year = 2019
UNION ALL SELECT 'world_totals', count(*), SUM(COALESCE(value, 0)) FROM world_totals WHERE year = 2019
