WITH x AS (SELECT year, exporter AS country, hs6 AS product, SUM(COALESCE(value, 0)) AS x
           FROM world_exports GROUP BY ALL HAVING SUM(COALESCE(value, 0)) > 0),
w AS (SELECT year, hs6 AS product, SUM(COALESCE(value, 0)) AS wv
      FROM world_totals GROUP BY ALL HAVING SUM(COALESCE(value, 0)) > 0)
SELECT x.year, x.country, x.product, x.x AS exported, x.x / xt.xtot AS x_share,
       (x.x / xt.xtot) / (w.wv / wt.wtot) AS rca
FROM x
JOIN (SELECT year, country, SUM(x) AS xtot FROM x GROUP BY ALL) xt USING (year, country)
LEFT JOIN w USING (year, product)
LEFT JOIN (SELECT year, SUM(wv) AS wtot FROM w GROUP BY ALL) wt USING (year)
