SELECT year, exporter_code, importer_code, hs6, value, qty FROM flows
