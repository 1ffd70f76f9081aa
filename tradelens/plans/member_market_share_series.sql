WITH ex AS (SELECT f.year, k.country, SUM(COALESCE(f.value, 0)) AS exported
            FROM fact f JOIN markets k ON f.exporter = k.country AND f.importer = k.partner
            WHERE k.market = 'BLOC'
            GROUP BY ALL HAVING SUM(COALESCE(f.value, 0)) > 0),
sz AS (SELECT w.year, k.country, SUM(w.value) AS market_imports
       FROM world_imports w JOIN markets k ON w.importer = k.partner
       WHERE k.market = 'BLOC'
       GROUP BY ALL HAVING SUM(w.value) > 0),
s AS (SELECT ex.year, ex.country, ex.exported, sz.market_imports,
             ex.exported / sz.market_imports * 100 AS share_pct
      FROM ex LEFT JOIN sz USING (year, country))
SELECT s.year, s.country, s.exported, s.market_imports, s.share_pct,
       s.share_pct - p.share_pct AS share_change_pp
FROM s LEFT JOIN s p ON p.country = s.country AND p.year = s.year - 1
