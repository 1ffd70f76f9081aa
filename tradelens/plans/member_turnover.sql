SELECT m.iso3, m.member_name AS name, m.lat, m.lon, CAST(m.accession AS INTEGER) AS accession, t.turnover
FROM bloc_members m
LEFT JOIN (SELECT country AS iso3, SUM(value) AS turnover FROM sides GROUP BY ALL) t ON t.iso3 = m.iso3
