SELECT iso3, turnover / SUM(turnover) OVER () * 100 AS share_pct
FROM (SELECT m.iso3, t.turnover FROM bloc_members m
      JOIN (SELECT country AS iso3, SUM(value) AS turnover FROM sides GROUP BY ALL) t ON t.iso3 = m.iso3)
