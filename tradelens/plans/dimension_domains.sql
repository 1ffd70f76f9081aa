SELECT 'year' AS kind, CAST(year AS VARCHAR) AS value, CAST(row_number() OVER (ORDER BY year) AS INTEGER) AS pos
FROM (SELECT DISTINCT year FROM fact)
UNION ALL
SELECT 'member' AS kind, member_name AS value,
       CAST(row_number() OVER (ORDER BY member_name) AS INTEGER) AS pos
FROM bloc_members
