SELECT f.year, f.exporter, f.importer, f.hs6, f.value, f.qty
FROM fact f
WHERE f.year BETWEEN 2018 AND 2020
  AND f.exporter IN (SELECT iso3 FROM bloc_members WHERE accession <= 2011)
  AND f.importer IN (SELECT iso3 FROM bloc_members WHERE iso3 NOT IN
                     (SELECT iso3 FROM bloc_members WHERE accession <= 2011))
