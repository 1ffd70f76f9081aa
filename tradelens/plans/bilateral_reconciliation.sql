WITH traded AS (
    SELECT year, exporter, importer, SUM(COALESCE(value, 0)) AS computed FROM fact WHERE exporter <> importer GROUP BY ALL
),
exports AS (
    SELECT year, reporter_iso3 AS exporter, partner_iso3 AS importer, max(declared_value) AS declared_exports
    FROM crosscheck WHERE flow = 'X' AND partner_iso3 <> 'WLD' AND partner_iso3 <> reporter_iso3
    GROUP BY ALL HAVING max(declared_value) IS NOT NULL
),
imports AS (
    SELECT year, partner_iso3 AS exporter, reporter_iso3 AS importer, max(declared_value) AS declared_imports
    FROM crosscheck WHERE flow = 'M' AND partner_iso3 <> 'WLD' AND partner_iso3 <> reporter_iso3
    GROUP BY ALL HAVING max(declared_value) IS NOT NULL
),
matched AS (
    SELECT * FROM traded FULL JOIN exports USING (year, exporter, importer) FULL JOIN imports USING (year, exporter, importer)
)
SELECT year, exporter, importer, computed, declared_exports, declared_imports,
       CASE WHEN declared_exports = 0 THEN CASE WHEN computed > 0 THEN CAST('Infinity' AS DOUBLE) END
            ELSE (computed - declared_exports) / declared_exports * 100 END AS exports_diff_pct,
       CASE WHEN declared_imports = 0 THEN CASE WHEN computed > 0 THEN CAST('Infinity' AS DOUBLE) END
            ELSE (computed - declared_imports) / declared_imports * 100 END AS imports_diff_pct,
       CASE WHEN declared_exports = 0 THEN CASE WHEN declared_imports > 0 THEN CAST('Infinity' AS DOUBLE) END
            ELSE (declared_imports - declared_exports) / declared_exports * 100 END AS mirror_diff_pct
FROM matched
