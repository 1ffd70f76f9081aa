WITH suppliers AS (
    SELECT f.year, i.iso3 AS importer, f.hs6, f.exporter_code, SUM(COALESCE(f.value, 0)) AS v
    FROM flows f JOIN member_codes i ON f.importer_code = i.country_code
    GROUP BY ALL HAVING SUM(COALESCE(f.value, 0)) > 0
),
ranked AS (
    SELECT s.*, e.iso3 AS supplier,
           row_number() OVER (PARTITION BY year, importer, hs6 ORDER BY round(v, 2) DESC, exporter_code) AS place
    FROM suppliers s LEFT JOIN member_codes e ON s.exporter_code = e.country_code
)
SELECT year, importer, hs6, SUM(v) AS value, count(*) AS n_suppliers,
       CAST(max(CASE WHEN place = 1 THEN exporter_code END) AS BIGINT) AS top_supplier,
       max(CASE WHEN place = 1 THEN v END) / SUM(v) * 100 AS top_share_pct,
       SUM(v * v) / pow(SUM(v), 2) AS hhi,
       SUM(CASE WHEN supplier <> importer THEN v ELSE 0 END) / SUM(v) * 100 AS bloc_share_pct
FROM ranked GROUP BY year, importer, hs6
