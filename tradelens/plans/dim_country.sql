SELECT country_code, iso3, name, lat, lon, CAST(accession AS INTEGER) AS accession FROM member_codes
