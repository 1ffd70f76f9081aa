SELECT hs6, sitc3, tech_code FROM tech_lookup
