WITH s AS (
    SELECT side, country, tier, SUM(value) AS value FROM (
        SELECT 'exporter' AS side, exporter AS country, tier, COALESCE(value, 0) AS value FROM enriched
        UNION ALL
        SELECT 'importer' AS side, importer AS country, tier, COALESCE(value, 0) AS value FROM enriched
    ) GROUP BY ALL),
r AS (SELECT s.*, s.value / SUM(s.value) OVER (PARTITION BY s.side, s.country) * 100 AS share_pct FROM s)
SELECT r.side, r.country, r.tier, CAST(t.tier_rank AS INTEGER) AS tier_rank, r.value, r.share_pct
FROM r JOIN (SELECT DISTINCT tier, tier_rank FROM tiers) t ON t.tier = r.tier
WHERE r.value > 0
