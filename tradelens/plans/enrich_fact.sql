SELECT year, exporter, importer, hs6, value, qty, hs2, tech_code, tier FROM enriched
