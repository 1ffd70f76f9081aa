SELECT a, b, v_ab, v_ba, v_ab - v_ba AS balance,
       CASE WHEN v_ab - v_ba >= 0 THEN 'surplus' ELSE 'deficit' END AS status,
       CASE WHEN v_ab + v_ba > 0 THEN abs(v_ab - v_ba) / (v_ab + v_ba) * 100 END AS asymmetry_pct
FROM (SELECT a, b,
             SUM(CASE WHEN direction = 'a_to_b' THEN COALESCE(value, 0) ELSE 0 END) AS v_ab,
             SUM(CASE WHEN direction = 'b_to_a' THEN COALESCE(value, 0) ELSE 0 END) AS v_ba
      FROM pairs GROUP BY a, b)
