WITH tot AS (SELECT side, country, substr(hs6, 1, 2) AS product, SUM(value) AS value FROM sides GROUP BY ALL),
top AS (SELECT side, country, product FROM (
            SELECT *, row_number() OVER (PARTITION BY side, country ORDER BY value DESC, product) AS rk
            FROM tot WHERE value > 0) WHERE rk <= 12),
cells AS (SELECT side, country, partner, substr(hs6, 1, 2) AS product, SUM(value) AS value
          FROM sides GROUP BY ALL HAVING SUM(value) > 0)
SELECT c.side, c.country, c.partner, c.product, c.value,
       SUM(c.value) OVER (PARTITION BY c.side, c.country, c.partner) AS partner_total
FROM cells c JOIN top t ON c.side = t.side AND c.country = t.country AND c.product = t.product
