WITH codes AS (
    SELECT CAST(country_code AS INTEGER) AS code, country_iso3 AS iso3, country_iso3 IN (SELECT iso3 FROM bloc_members) AS member
    FROM country_codes WHERE country_iso3 IS NOT NULL
),
named AS (
    SELECT f.year, COALESCE(f.value, 0) AS v, e.iso3 AS e, i.iso3 AS i, COALESCE(e.member, FALSE) AS em, COALESCE(i.member, FALSE) AS im
    FROM flows f LEFT JOIN codes e ON f.exporter_code = e.code LEFT JOIN codes i ON f.importer_code = i.code
),
candidates AS (
    SELECT DISTINCT year, e AS c FROM named WHERE im AND NOT em AND e IS NOT NULL
    UNION SELECT DISTINCT year, i AS c FROM named WHERE em AND NOT im AND i IS NOT NULL
),
sums AS (
    SELECT year, c, COALESCE(SUM(v) FILTER (e = c AND im), 0) AS to_bloc, COALESCE(SUM(v) FILTER (em AND i = c), 0) AS from_bloc,
           COALESCE(SUM(v) FILTER (em AND im), 0) AS a, COALESCE(SUM(v) FILTER (em), 0) AS b,
           COALESCE(SUM(v) FILTER ((em OR e = c) AND (im OR i = c)), 0) AS aj, COALESCE(SUM(v) FILTER (em OR e = c), 0) AS bj
    FROM candidates JOIN named USING (year) GROUP BY ALL
)
SELECT year, c AS candidate, to_bloc, from_bloc, a / NULLIF(b, 0) * 100 AS inside_pct, aj / NULLIF(bj, 0) * 100 AS inside_pct_joined,
       aj / NULLIF(bj, 0) * 100 - a / NULLIF(b, 0) * 100 AS gain
FROM sums
