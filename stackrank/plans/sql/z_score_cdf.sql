-- include: sample_diagnostics
SELECT config_level, rn_1_2, rn_1, bin, left_edge,
  CAST(sum(count) OVER (PARTITION BY config_level, rn_1_2, rn_1 ORDER BY bin) AS DOUBLE)
    / sum(count) OVER (PARTITION BY config_level, rn_1_2, rn_1) AS cdf
FROM zhist
