SELECT reporter_iso3, year, count(declared_value) AS cells FROM crosscheck GROUP BY ALL
