WITH x AS (SELECT year, exporter AS c, hs6, value AS v, SUM(value) OVER (PARTITION BY year, exporter) AS t FROM world_exports WHERE value > 0),
m AS (SELECT year, importer AS c, hs6, value AS v, SUM(value) OVER (PARTITION BY year, importer) AS t FROM world_imports WHERE value > 0),
xs AS (SELECT DISTINCT year, c, t FROM x),
ms AS (SELECT DISTINCT year, c, t FROM m),
w AS (SELECT year, SUM(value) AS t FROM world_totals WHERE value > 0 GROUP BY ALL),
traded AS (SELECT year, exporter, importer, SUM(COALESCE(value, 0)) AS v FROM fact GROUP BY ALL),
demand AS (SELECT x.year, x.c AS e, m.c AS i, SUM(least(x.v / x.t, m.v / m.t)) AS s FROM x JOIN m USING (year, hs6) GROUP BY ALL),
rival AS (SELECT x.year, x.c AS e, y.c AS i, SUM(least(x.v / x.t, y.v / y.t)) AS s FROM x JOIN x y USING (year, hs6) GROUP BY ALL)
SELECT xs.year, xs.c AS exporter, ms.c AS importer, COALESCE(t.v, 0) AS traded,
       (COALESCE(t.v, 0) / xs.t) / (ms.t / w.t) AS intensity, COALESCE(d.s, 0) * 100 AS complementarity,
       CASE WHEN ys.c IS NOT NULL THEN COALESCE(r.s, 0) * 100 END AS similarity
FROM xs JOIN ms ON xs.year = ms.year AND xs.c <> ms.c JOIN w ON w.year = xs.year
LEFT JOIN xs ys ON ys.year = xs.year AND ys.c = ms.c
LEFT JOIN traded t ON t.year = xs.year AND t.exporter = xs.c AND t.importer = ms.c
LEFT JOIN demand d ON d.year = xs.year AND d.e = xs.c AND d.i = ms.c
LEFT JOIN rival r ON r.year = xs.year AND r.e = xs.c AND r.i = ms.c
