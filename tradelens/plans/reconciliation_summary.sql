WITH c AS (SELECT flow, abs(diff_pct) AS a,
                  row_number() OVER (PARTITION BY flow ORDER BY abs(diff_pct)) AS rn,
                  count(*) OVER (PARTITION BY flow) AS n
           FROM reconciled WHERE diff_pct IS NOT NULL),
med AS (SELECT flow, CASE WHEN min(a) = max(a) THEN min(a) ELSE (min(a) + max(a)) / 2 END AS median_abs_pct
        FROM c WHERE rn IN ((n + 1) // 2, (n + 2) // 2) GROUP BY flow)
SELECT r.flow, count(r.diff_pct) AS n_compared, count(*) FILTER (WHERE abs(r.diff_pct) > 10) AS n_flagged,
       any_value(m.median_abs_pct) AS median_abs_pct, count(*) FILTER (WHERE r.declared IS NULL) AS n_gaps
FROM reconciled r LEFT JOIN med m ON m.flow = r.flow
GROUP BY r.flow
