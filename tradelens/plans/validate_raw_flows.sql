WITH r AS (
    SELECT f.*, CAST(regexp_extract(file_name, '_y([0-9]{4})', 1) AS INTEGER) AS fy,
           ci.country_code IS NULL OR cj.country_code IS NULL AS unknown
    FROM trade_flows f
    LEFT JOIN country_codes ci ON ci.country_code = f.i
    LEFT JOIN country_codes cj ON cj.country_code = f.j
),
issues AS (
    SELECT file_name, 'year_mismatch' AS issue FROM r WHERE t <> fy
    UNION ALL SELECT file_name, 'null_value' FROM r WHERE v IS NULL
    UNION ALL SELECT file_name, 'zero_value' FROM r WHERE v = 0
    UNION ALL SELECT file_name, 'negative_value' FROM r WHERE v < 0
    UNION ALL SELECT file_name, 'bad_product_code' FROM r WHERE NOT regexp_full_match(k, '[0-9]{5,6}')
    UNION ALL SELECT file_name, 'unknown_country' FROM r WHERE unknown
    UNION ALL SELECT file_name, 'self_flow' FROM r WHERE i = j
    UNION ALL SELECT file_name, 'bad_quantity' FROM r
        WHERE q IS NULL OR NOT regexp_full_match(trim(q), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
)
SELECT file_name, issue, count(*) AS n_rows FROM issues GROUP BY ALL
UNION ALL
SELECT file_name, 'repeated_row' AS issue, n_rows FROM (
    SELECT file_name, CAST(SUM(n - 1) AS BIGINT) AS n_rows
    FROM (SELECT file_name, count(*) AS n FROM trade_flows
          GROUP BY file_name, t, i, j, k, v, q, loaded_at) GROUP BY file_name
) WHERE n_rows > 0
