-- include: sample_diagnostics
,
zc AS (
  SELECT config_level, rn_1_2, rn_1, bin, left_edge,
    CAST(sum(count) OVER (PARTITION BY config_level, rn_1_2, rn_1 ORDER BY bin) AS DOUBLE)
      / sum(count) OVER (PARTITION BY config_level, rn_1_2, rn_1) AS cdf
  FROM zhist),
xs AS (SELECT DISTINCT config_level, rn_1_2, left_edge AS x FROM zc),
ranks AS (SELECT DISTINCT config_level, rn_1_2, rn_1 FROM zc),
xgrid AS (SELECT x.config_level, x.rn_1_2, x.x, r.rn_1 FROM xs x JOIN ranks r USING (config_level, rn_1_2)),
forward AS (
  SELECT g.config_level, g.rn_1_2, g.x, g.rn_1, c.cdf
  FROM xgrid g ASOF LEFT JOIN zc c
    ON g.config_level = c.config_level AND g.rn_1_2 = c.rn_1_2 AND g.rn_1 = c.rn_1 AND g.x >= c.left_edge),
filled AS (
  SELECT f.config_level, f.rn_1_2, f.x, f.rn_1, coalesce(f.cdf, b.cdf) AS cdf
  FROM forward f JOIN zc b
    ON b.config_level = f.config_level AND b.rn_1_2 = f.rn_1_2 AND b.rn_1 = f.rn_1 AND b.bin = 1),
x_star AS (SELECT config_level, rn_1_2, max(x) AS xs FROM filled WHERE x < 2 GROUP BY config_level, rn_1_2),
ordering AS (
  SELECT f.config_level, f.rn_1_2, f.rn_1,
    CAST(row_number() OVER (PARTITION BY f.config_level, f.rn_1_2 ORDER BY f.cdf DESC, f.rn_1) AS INTEGER) AS series_rank
  FROM filled f JOIN x_star s ON s.config_level = f.config_level AND s.rn_1_2 = f.rn_1_2 AND f.x = s.xs)
SELECT f.config_level, f.rn_1_2, f.x, f.rn_1, f.cdf, o.series_rank
FROM filled f LEFT JOIN ordering o USING (config_level, rn_1_2, rn_1)
