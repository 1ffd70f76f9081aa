SELECT level, year, country, market, gl,
       CASE WHEN gl >= 60 THEN 'high' WHEN gl >= 30 THEN 'moderate' WHEN gl IS NOT NULL THEN 'low' END AS band
FROM gl_aggregate
