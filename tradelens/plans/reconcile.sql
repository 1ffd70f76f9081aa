SELECT flow, year, iso3, computed, declared, diff_pct FROM reconciled
