SELECT r.flow,
       CAST(row_number() OVER (PARTITION BY r.flow ORDER BY abs(r.diff_pct) DESC, r.iso3, r.year) AS INTEGER) AS rank,
       m.member_name AS name, r.iso3, r.year, r.computed, r.declared, r.diff_pct,
       abs(r.diff_pct) > 10 AS flagged,
       CASE WHEN abs(r.computed) >= 1e9 THEN 'US$ ' || format('{:,.1f}', r.computed / 1e9) || ' bi'
            WHEN abs(r.computed) >= 1e6 THEN 'US$ ' || format('{:,.1f}', r.computed / 1e6) || ' mi'
            ELSE 'US$ ' || format('{:,.0f}', r.computed) END AS computed_text,
       CASE WHEN abs(r.declared) >= 1e9 THEN 'US$ ' || format('{:,.1f}', r.declared / 1e9) || ' bi'
            WHEN abs(r.declared) >= 1e6 THEN 'US$ ' || format('{:,.1f}', r.declared / 1e6) || ' mi'
            ELSE 'US$ ' || format('{:,.0f}', r.declared) END AS declared_text,
       format('{:+.1f}', r.diff_pct) || '%' AS diff_text
FROM reconciled r LEFT JOIN bloc_members m ON m.iso3 = r.iso3
WHERE r.diff_pct IS NOT NULL
