SELECT 'fact_hs6' AS table_name, year, 'rows' AS metric, CAST(count(*) AS DOUBLE) AS value FROM fact GROUP BY year
UNION ALL SELECT 'fact_hs6', year, 'value', SUM(COALESCE(value, 0)) FROM fact GROUP BY year
UNION ALL SELECT 'world_exports', year, 'rows', CAST(count(*) AS DOUBLE) FROM world_exports GROUP BY year
UNION ALL SELECT 'world_imports', year, 'rows', CAST(count(*) AS DOUBLE) FROM world_imports GROUP BY year
UNION ALL SELECT 'world_totals', year, 'rows', CAST(count(*) AS DOUBLE) FROM world_totals GROUP BY year
UNION ALL SELECT 'crosscheck', CAST(NULL AS INTEGER), 'min_year', CAST(min(year) AS DOUBLE) FROM crosscheck
UNION ALL SELECT 'crosscheck', CAST(NULL AS INTEGER), 'max_year', CAST(max(year) AS DOUBLE) FROM crosscheck
UNION ALL SELECT 'lookup_hs6_tech', CAST(NULL AS INTEGER), 'rows', CAST(count(*) AS DOUBLE) FROM tech_lookup
UNION ALL SELECT 'lookup_hs6_tech', CAST(NULL AS INTEGER), 'ldc99_fallbacks',
                 CAST(count(*) FILTER (WHERE tech_code = 'LDC99') AS DOUBLE) FROM tech_lookup
