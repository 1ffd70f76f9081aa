SELECT a, b, direction, year, exporter, importer, hs6, value, qty FROM pairs
