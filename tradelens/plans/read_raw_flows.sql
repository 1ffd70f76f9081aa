SELECT CAST(regexp_extract(file_name, '_y([0-9]{4})', 1) AS INTEGER) AS year, t,
       CAST(i AS INTEGER) AS i, CAST(j AS INTEGER) AS j, k, v, q
FROM trade_flows
