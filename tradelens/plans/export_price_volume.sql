WITH cells AS (
    SELECT e.iso3 AS exporter, importer_code, hs6, year, SUM(value) AS v, SUM(qty) AS q
    FROM flows f JOIN member_codes e ON f.exporter_code = e.country_code
    WHERE value IS NOT NULL AND qty IS NOT NULL GROUP BY ALL HAVING SUM(value) > 0 AND SUM(qty) > 0
),
sums AS (
    SELECT exporter, l.year, count(*) AS n_matched, SUM(l.v) AS v1, SUM(e.v) AS v0,
           SUM(l.v / l.q * e.q) AS old_basket, SUM(e.v / e.q * l.q) AS new_basket
    FROM cells l JOIN cells e USING (exporter, importer_code, hs6) WHERE e.year = l.year - 1 GROUP BY ALL
)
SELECT exporter, year, n_matched, v1 / v0 * 100 AS value_index,
       sqrt(old_basket / v0 * v1 / new_basket) * 100 AS price_index,
       v1 / v0 * 100 / sqrt(old_basket / v0 * v1 / new_basket) AS volume_index
FROM sums
