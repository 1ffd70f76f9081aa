SELECT m.iso3, COALESCE(c.n, 0) AS n_codes
FROM (SELECT DISTINCT iso3 FROM bloc_members) m
LEFT JOIN (SELECT country_iso3, count(*) AS n FROM country_codes GROUP BY ALL) c ON c.country_iso3 = m.iso3
WHERE COALESCE(c.n, 0) <> 1
