WITH months AS (
    SELECT CAST(regexp_extract(file_name, '_y([0-9]{4})', 1) AS INTEGER) AS year, e.iso3 AS exporter,
           CAST(date_trunc('month', loaded_at) AS DATE) AS landed_month, count(*) AS n_rows,
           SUM(COALESCE(v * 1000.0, 0)) AS added
    FROM trade_flows f JOIN member_codes e ON f.i = e.country_code GROUP BY ALL
),
running AS (
    SELECT *, SUM(added) OVER (PARTITION BY year, exporter ORDER BY landed_month) AS total FROM months
)
SELECT year, exporter, landed_month, n_rows, added, total,
       added / NULLIF(lag(total) OVER (PARTITION BY year, exporter ORDER BY landed_month), 0) * 100 AS revision_pct
FROM running
