WITH supply AS (SELECT year, exporter, hs6, value AS supply FROM world_exports WHERE value > 0),
demand AS (SELECT year, importer, hs6, value AS demand FROM world_imports WHERE value > 0),
traded AS (SELECT year, exporter, importer, hs6, SUM(COALESCE(value, 0)) AS traded FROM fact GROUP BY ALL)
SELECT year, exporter, importer, hs6, supply, demand, COALESCE(traded, 0) AS traded,
       least(supply, demand) - COALESCE(traded, 0) AS potential
FROM supply JOIN demand USING (year, hs6) LEFT JOIN traded USING (year, exporter, importer, hs6)
WHERE exporter <> importer AND least(supply, demand) - COALESCE(traded, 0) >= 0.01
