SELECT doc, sitc_group, count(DISTINCT tech_code) AS n_categories
FROM hierarchy GROUP BY ALL HAVING count(DISTINCT tech_code) > 1
