-- Derived tables shared by the checking SQL of every job (typed flows, member codes, fact, world tables).
WITH
flows AS (
    SELECT
        CAST(regexp_extract(file_name, '_y([0-9]{4})', 1) AS INTEGER) AS year,
        CAST(i AS INTEGER) AS exporter_code,
        CAST(j AS INTEGER) AS importer_code,
        CASE WHEN length(k) < 6 THEN lpad(k, 6, '0') ELSE k END AS hs6,
        v * 1000.0 AS value,
        CASE WHEN regexp_full_match(trim(q), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(trim(q) AS DOUBLE) END AS qty
    FROM trade_flows
),
member_codes AS (
    SELECT CAST(c.country_code AS INTEGER) AS country_code, c.country_iso3 AS iso3,
           m.member_name AS name, m.lat, m.lon, m.accession
    FROM country_codes c JOIN bloc_members m ON c.country_iso3 = m.iso3
),
fact AS (
    SELECT f.year, e.iso3 AS exporter, i.iso3 AS importer, f.hs6, f.value, f.qty
    FROM flows f
    JOIN member_codes e ON f.exporter_code = e.country_code
    JOIN member_codes i ON f.importer_code = i.country_code
),
world_exports AS (
    SELECT f.year, e.iso3 AS exporter, f.hs6, SUM(COALESCE(f.value, 0)) AS value
    FROM flows f JOIN member_codes e ON f.exporter_code = e.country_code
    GROUP BY ALL
),
world_imports AS (
    SELECT f.year, i.iso3 AS importer, f.hs6, SUM(COALESCE(f.value, 0)) AS value
    FROM flows f JOIN member_codes i ON f.importer_code = i.country_code
    GROUP BY ALL
),
world_totals AS (
    SELECT year, hs6, SUM(COALESCE(value, 0)) AS value FROM flows GROUP BY ALL
),
members AS (
    SELECT DISTINCT iso3 FROM bloc_members
),
markets AS (
    SELECT a.iso3 AS country, 'BLOC' AS market, b.iso3 AS partner
    FROM members a JOIN members b ON a.iso3 <> b.iso3
    UNION ALL
    SELECT a.iso3 AS country, b.iso3 AS market, b.iso3 AS partner
    FROM members a JOIN members b ON a.iso3 <> b.iso3
)
,
pairs AS (
    SELECT least(exporter, importer) AS a, greatest(exporter, importer) AS b,
           CASE WHEN exporter < importer THEN 'a_to_b' ELSE 'b_to_a' END AS direction,
           year, exporter, importer, hs6, value, qty
    FROM fact WHERE exporter <> importer
),
sides AS (
    SELECT 'exporter' AS side, exporter AS country, importer AS partner, year, hs6,
           COALESCE(value, 0) AS value FROM fact
    UNION ALL
    SELECT 'importer' AS side, importer AS country, exporter AS partner, year, hs6,
           COALESCE(value, 0) AS value FROM fact
),
hs2_items AS (
    SELECT fetched_at, generate_subscripts(results, 1) AS pos, unnest(results) AS item
    FROM hs_reference
),
dim_hs2 AS (
    SELECT hs2,
           CASE WHEN strpos(text, ' - ') > 0
                THEN regexp_replace(substr(text, strpos(text, ' - ') + 3), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')
           END AS desc_en
    FROM (
        SELECT item.id AS hs2, item.text AS text,
               row_number() OVER (PARTITION BY item.id ORDER BY fetched_at DESC, pos DESC) AS rn
        FROM hs2_items WHERE regexp_full_match(item.id, '[0-9]{2}')
    ) WHERE rn = 1
),
hs2_labels AS (
    SELECT hs2 AS product, substr(hs2 || ' - ' || min(desc_en), 1, 55) AS label FROM dim_hs2 GROUP BY hs2
),
gl_pairs_hs2 AS (
    SELECT year, exporter, importer, substr(hs6, 1, 2) AS product, SUM(COALESCE(value, 0)) AS value
    FROM fact GROUP BY ALL
),
gl_sums_hs2 AS (
    SELECT year, country, market, product, SUM(x) AS x, SUM(m) AS m FROM (
        SELECT b.year, k.country, k.market, b.product, b.value AS x, CAST(NULL AS DOUBLE) AS m
        FROM gl_pairs_hs2 b JOIN markets k ON b.exporter = k.country AND b.importer = k.partner
        UNION ALL
        SELECT b.year, k.country, k.market, b.product, CAST(NULL AS DOUBLE) AS x, b.value AS m
        FROM gl_pairs_hs2 b JOIN markets k ON b.importer = k.country AND b.exporter = k.partner
    ) GROUP BY ALL
),
gl_hs2 AS (
    SELECT year, country, market, product, xp AS x, mp AS m,
           (1 - abs(xp - mp) / (xp + mp)) * 100 AS gl
    FROM (SELECT *, CASE WHEN x > 0 THEN x ELSE 0 END AS xp, CASE WHEN m > 0 THEN m ELSE 0 END AS mp
          FROM gl_sums_hs2 WHERE x > 0 OR m > 0)
),
gl_pairs_hs6 AS (
    SELECT year, exporter, importer, hs6 AS product, SUM(COALESCE(value, 0)) AS value
    FROM fact GROUP BY ALL
),
gl_sums_hs6 AS (
    SELECT year, country, market, product, SUM(x) AS x, SUM(m) AS m FROM (
        SELECT b.year, k.country, k.market, b.product, b.value AS x, CAST(NULL AS DOUBLE) AS m
        FROM gl_pairs_hs6 b JOIN markets k ON b.exporter = k.country AND b.importer = k.partner
        UNION ALL
        SELECT b.year, k.country, k.market, b.product, CAST(NULL AS DOUBLE) AS x, b.value AS m
        FROM gl_pairs_hs6 b JOIN markets k ON b.importer = k.country AND b.exporter = k.partner
    ) GROUP BY ALL
),
gl_hs6 AS (
    SELECT year, country, market, product, xp AS x, mp AS m,
           (1 - abs(xp - mp) / (xp + mp)) * 100 AS gl
    FROM (SELECT *, CASE WHEN x > 0 THEN x ELSE 0 END AS xp, CASE WHEN m > 0 THEN m ELSE 0 END AS mp
          FROM gl_sums_hs6 WHERE x > 0 OR m > 0)
),
gl_aggregate AS (
    SELECT level, year, country, market, (t - d) / t * 100 AS gl FROM (
        SELECT 'hs2' AS level, year, country, market, SUM(x + m) AS t, SUM(abs(x - m)) AS d
        FROM gl_hs2 GROUP BY ALL
        UNION ALL
        SELECT 'hs6' AS level, year, country, market, SUM(x + m) AS t, SUM(abs(x - m)) AS d
        FROM gl_hs6 GROUP BY ALL
    )
),
ms_pairs AS (
    SELECT year, exporter, importer, substr(hs6, 1, 2) AS product, SUM(COALESCE(value, 0)) AS value
    FROM fact GROUP BY ALL
),
ms_exported AS (
    SELECT b.year, k.country, k.market, b.product, SUM(b.value) AS exported
    FROM ms_pairs b JOIN markets k ON b.exporter = k.country AND b.importer = k.partner
    GROUP BY ALL HAVING SUM(b.value) > 0
),
ms_world AS (
    SELECT year, importer, substr(hs6, 1, 2) AS product, SUM(COALESCE(value, 0)) AS value
    FROM world_imports GROUP BY ALL
),
ms_size AS (
    SELECT w.year, k.country, k.market, w.product, SUM(w.value) AS market_imports
    FROM ms_world w JOIN markets k ON w.importer = k.partner
    GROUP BY ALL HAVING SUM(w.value) > 0
),
market_share AS (
    SELECT e.year, e.country, e.market, e.product, e.exported, s.market_imports,
           e.exported / s.market_imports * 100 AS share_pct
    FROM ms_exported e LEFT JOIN ms_size s USING (year, country, market, product)
),
rca_x AS (
    SELECT year, exporter AS country, substr(hs6, 1, 2) AS product, SUM(COALESCE(value, 0)) AS x
    FROM world_exports GROUP BY ALL HAVING SUM(COALESCE(value, 0)) > 0
),
rca_w AS (
    SELECT year, substr(hs6, 1, 2) AS product, SUM(COALESCE(value, 0)) AS wv
    FROM world_totals GROUP BY ALL HAVING SUM(COALESCE(value, 0)) > 0
),
rca_hs2 AS (
    SELECT x.year, x.country, x.product, x.x AS exported, x.x / xt.xtot AS x_share,
           (x.x / xt.xtot) / (w.wv / wt.wtot) AS rca
    FROM rca_x x
    JOIN (SELECT year, country, SUM(x) AS xtot FROM rca_x GROUP BY ALL) xt USING (year, country)
    LEFT JOIN rca_w w USING (year, product)
    LEFT JOIN (SELECT year, SUM(wv) AS wtot FROM rca_w GROUP BY ALL) wt USING (year)
),
concordance AS (
    SELECT hs6, arg_max(sitc3, line_no) AS sitc3 FROM (
        SELECT CASE WHEN length(h) < 6 THEN lpad(h, 6, '0') ELSE h END AS hs6, sitc3, line_no
        FROM (SELECT regexp_replace(hs_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS h,
                     regexp_replace(sitc_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS sitc3, line_no
              FROM hs_sitc_map)
    ) GROUP BY hs6
),
doc_lines AS (
    SELECT DISTINCT ON (doc, line_no) doc, line_no, line FROM tech_doc_lines ORDER BY doc, line_no
),
headings AS (
    SELECT doc, line_no,
           regexp_extract(line, '^[\s\p{Z}]*(LDC[0-9]{2})[\s\p{Z}]+(\S.*?)[\s\p{Z}]*$', 1) AS tech_code,
           regexp_extract(line, '^[\s\p{Z}]*(LDC[0-9]{2})[\s\p{Z}]+(\S.*?)[\s\p{Z}]*$', 2) AS label
    FROM doc_lines WHERE regexp_full_match(line, '[\s\p{Z}]*LDC[0-9]{2}[\s\p{Z}]+\S.*')
),
hierarchy AS (
    SELECT DISTINCT doc, sitc_group, tech_code FROM (
        SELECT doc, line_no,
               CASE WHEN regexp_full_match(line, '[\s\p{Z}]*[0-9]{3}[\s\p{Z}]+\S.*')
                    THEN regexp_extract(line, '^[\s\p{Z}]*([0-9]{3})', 1) END AS sitc_group,
               last_value(CASE WHEN regexp_full_match(line, '[\s\p{Z}]*LDC[0-9]{2}[\s\p{Z}]+\S.*')
                               THEN regexp_extract(line, '(LDC[0-9]{2})', 1) END IGNORE NULLS)
                   OVER (PARTITION BY doc ORDER BY line_no
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tech_code
        FROM doc_lines
    ) WHERE sitc_group IS NOT NULL AND tech_code IS NOT NULL
),
tiers AS (
    SELECT * FROM (VALUES
        ('LDC01', 'Primary', 1), ('LDC02', 'Resource-based', 2), ('LDC03', 'Resource-based', 2),
        ('LDC04', 'Low technology', 3), ('LDC05', 'Low technology', 3),
        ('LDC06', 'Medium technology', 4), ('LDC07', 'Medium technology', 4),
        ('LDC08', 'Medium technology', 4), ('LDC09', 'High technology', 5),
        ('LDC10', 'High technology', 5), ('LDC99', 'Unclassified', 6)
    ) AS t(tech_code, tier, tier_rank)
),
dim_tech AS (
    SELECT h.tech_code,
           regexp_replace(arg_max(h.label, (h.doc, h.line_no)), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS label_en,
           t.tier, CAST(t.tier_rank AS INTEGER) AS tier_rank
    FROM headings h JOIN tiers t USING (tech_code)
    GROUP BY h.tech_code, t.tier, t.tier_rank
),
tech_lookup AS (
    SELECT c.hs6, c.sitc3, COALESCE(g.tc, 'LDC99') AS tech_code
    FROM concordance c
    LEFT JOIN (SELECT sitc_group, min(tech_code) AS tc FROM hierarchy GROUP BY sitc_group) g
      ON substr(c.sitc3, 1, 3) = g.sitc_group
),
enriched AS (
    SELECT f.year, f.exporter, f.importer, f.hs6, f.value, f.qty, substr(f.hs6, 1, 2) AS hs2,
           l.tech_code, COALESCE(d.tier, 'Unclassified') AS tier
    FROM fact f LEFT JOIN tech_lookup l USING (hs6) LEFT JOIN dim_tech d ON d.tech_code = l.tech_code
),
crosscheck AS (
    SELECT CAST(e.period AS INTEGER) AS year, r.iso3 AS reporter_iso3,
           CASE WHEN e.partnerCode = 0 THEN 'WLD' ELSE p.iso3 END AS partner_iso3,
           e.flowCode AS flow, e.primaryValue AS declared_value
    FROM (
        SELECT unnest(data) AS e FROM declared_totals d
        WHERE fetched_at = (SELECT max(fetched_at) FROM declared_totals d2 WHERE d2.period = d.period)
    ) x
    JOIN bloc_members r ON r.declared_code = e.reporterCode
    LEFT JOIN bloc_members p ON p.declared_code = e.partnerCode
    WHERE e.partnerCode = 0 OR p.iso3 IS NOT NULL
),
computed AS (
    SELECT 'X' AS flow, year, exporter AS iso3, SUM(COALESCE(value, 0)) AS computed
    FROM world_exports GROUP BY ALL
    UNION ALL
    SELECT 'M' AS flow, year, importer AS iso3, SUM(COALESCE(value, 0)) AS computed
    FROM world_imports GROUP BY ALL
),
reconciled AS (
    SELECT c.flow, c.year, c.iso3, c.computed, d.declared_value AS declared,
           CASE WHEN d.declared_value IS NULL THEN NULL
                WHEN d.declared_value = 0 THEN
                    CASE WHEN c.computed > 0 THEN CAST('Infinity' AS DOUBLE)
                         WHEN c.computed < 0 THEN CAST('-Infinity' AS DOUBLE) END
                ELSE (c.computed - d.declared_value) / d.declared_value * 100 END AS diff_pct
    FROM computed c
    LEFT JOIN (SELECT * FROM crosscheck WHERE partner_iso3 = 'WLD') d
      ON d.year = c.year AND d.flow = c.flow AND d.reporter_iso3 = c.iso3
)
