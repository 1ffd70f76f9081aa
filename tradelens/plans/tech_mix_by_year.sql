WITH s AS (
    SELECT side, country, year, tier, SUM(value) AS value FROM (
        SELECT 'exporter' AS side, exporter AS country, year, tier, COALESCE(value, 0) AS value FROM enriched
        UNION ALL
        SELECT 'importer' AS side, importer AS country, year, tier, COALESCE(value, 0) AS value FROM enriched
    ) GROUP BY ALL HAVING SUM(value) > 0)
SELECT s.side, s.country, s.year, s.tier, CAST(t.tier_rank AS INTEGER) AS tier_rank, s.value,
       s.value / SUM(s.value) OVER (PARTITION BY s.side, s.country, s.year) * 100 AS share_pct
FROM s JOIN (SELECT DISTINCT tier, tier_rank FROM tiers) t ON t.tier = s.tier
