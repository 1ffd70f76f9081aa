WITH countries AS (SELECT DISTINCT flow, iso3 FROM reconciled WHERE iso3 IN (SELECT iso3 FROM bloc_members)),
years AS (SELECT DISTINCT flow, year FROM reconciled WHERE diff_pct IS NOT NULL),
cells AS (SELECT flow, iso3, year, max(diff_pct) AS diff_pct FROM reconciled WHERE diff_pct IS NOT NULL GROUP BY ALL)
SELECT c.flow, c.iso3, y.year, cells.diff_pct
FROM countries c JOIN years y ON y.flow = c.flow
LEFT JOIN cells ON cells.flow = c.flow AND cells.iso3 = c.iso3 AND cells.year = y.year
