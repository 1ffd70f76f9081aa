SELECT COALESCE(d.tech_code, e.tech_code) AS tech_code,
       CASE WHEN d.tech_code IS NULL THEN 'expected' ELSE 'document' END AS found_in
FROM (SELECT DISTINCT tech_code FROM headings) d
FULL OUTER JOIN (SELECT tech_code FROM tiers) e ON d.tech_code = e.tech_code
WHERE d.tech_code IS NULL OR e.tech_code IS NULL
