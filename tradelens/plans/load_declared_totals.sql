SELECT year, reporter_iso3, partner_iso3, flow, declared_value FROM crosscheck
