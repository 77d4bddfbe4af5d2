-- include: sample_diagnostics
SELECT config_level, rn_1_2, rn_1, bin, left_edge, count FROM zhist
