SELECT doc, sitc_group, tech_code FROM hierarchy
