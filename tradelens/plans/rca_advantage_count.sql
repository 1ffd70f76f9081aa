SELECT year, country, count(*) FILTER (WHERE x_share >= 0.005) AS n_relevant,
       count(*) FILTER (WHERE x_share >= 0.005 AND rca > 1) AS n_advantage
FROM rca_hs2 GROUP BY ALL
