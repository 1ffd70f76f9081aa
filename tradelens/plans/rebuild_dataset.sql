SELECT 'fact_hs6' AS table_name, count(*) AS n_rows, COALESCE(SUM(value), 0) AS total_value FROM fact
UNION ALL SELECT 'world_exports', count(*), COALESCE(SUM(value), 0) FROM world_exports
UNION ALL SELECT 'world_imports', count(*), COALESCE(SUM(value), 0) FROM world_imports
UNION ALL SELECT 'world_totals', count(*), COALESCE(SUM(value), 0) FROM world_totals
UNION ALL SELECT 'crosscheck', count(*), COALESCE(SUM(declared_value), 0) FROM crosscheck
UNION ALL SELECT 'dim_country', count(*), NULL FROM member_codes
UNION ALL SELECT 'dim_product', count(*), NULL FROM product_codes
UNION ALL SELECT 'dim_hs2', count(*), NULL FROM dim_hs2
UNION ALL SELECT 'lookup_hs6_tech', count(*), NULL FROM tech_lookup
UNION ALL SELECT 'dim_tech', count(*), NULL FROM dim_tech
