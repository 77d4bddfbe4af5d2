-- include: sample_parameter_grid
,
zp_10_1_n1 AS (
  SELECT a.config_level, a.rn AS rn_1, b.rn - a.rn AS rn_1_2,
    least(abs(a.rps - b.rps) / sqrt(a.rps_std * a.rps_std + b.rps_std * b.rps_std), 2.5) AS z
  FROM stats_10_1_n1 a JOIN stats_10_1_n1 b
    ON a.config_level = b.config_level AND a.date = b.date AND a.geo_continent IS NOT DISTINCT FROM b.geo_continent AND a.country_code IS NOT DISTINCT FROM b.country_code AND a.domain IS NOT DISTINCT FROM b.domain AND a.device_category IS NOT DISTINCT FROM b.device_category AND a.rtt_category IS NOT DISTINCT FROM b.rtt_category AND b.rn > a.rn AND b.rn - a.rn <= 4
  WHERE a.rps_std > 0 AND b.rps_std > 0 AND a.config_level BETWEEN 2 AND 7),
zr_10_1_n1 AS (
  SELECT config_level, rn_1_2, rn_1,
    CASE WHEN min(z) = max(z) THEN min(z) - 0.5 ELSE min(z) END AS lo,
    CASE WHEN min(z) = max(z) THEN max(z) + 0.5 ELSE max(z) END AS hi
  FROM zp_10_1_n1 GROUP BY config_level, rn_1_2, rn_1),
zb_10_1_n1 AS (
  SELECT r.config_level, r.rn_1_2, r.rn_1, r.lo, (r.hi - r.lo) / 100.0 AS w, CAST(t.b AS INTEGER) AS bin
  FROM zr_10_1_n1 r CROSS JOIN range(1, 101) t(b)),
zn_10_1_n1 AS (
  SELECT g.config_level, g.rn_1_2, g.rn_1, g.bin, g.lo + (g.bin - 1) * g.w AS left_edge, count(z.z) AS n
  FROM zb_10_1_n1 g LEFT JOIN zp_10_1_n1 z
    ON z.config_level = g.config_level AND z.rn_1_2 = g.rn_1_2 AND z.rn_1 = g.rn_1
   AND z.z >= g.lo + (g.bin - 1) * g.w AND (z.z < g.lo + g.bin * g.w OR g.bin = 100)
  GROUP BY g.config_level, g.rn_1_2, g.rn_1, g.bin, g.lo, g.w),
zc_10_1_n1 AS (
  SELECT config_level, rn_1_2, rn_1, bin, left_edge,
    CAST(sum(n) OVER (PARTITION BY config_level, rn_1_2, rn_1 ORDER BY bin) AS DOUBLE)
      / sum(n) OVER (PARTITION BY config_level, rn_1_2, rn_1) AS cdf
  FROM zn_10_1_n1),
zx_10_1_n1 AS (
  SELECT x.config_level, x.rn_1_2, x.x, r.rn_1
  FROM (SELECT DISTINCT config_level, rn_1_2, left_edge AS x FROM zc_10_1_n1) x
  JOIN (SELECT DISTINCT config_level, rn_1_2, rn_1 FROM zc_10_1_n1) r USING (config_level, rn_1_2)),
zf_10_1_n1 AS (
  SELECT g.config_level, g.rn_1_2, g.x, g.rn_1, coalesce(c.cdf, b.cdf) AS cdf
  FROM zx_10_1_n1 g ASOF LEFT JOIN zc_10_1_n1 c
    ON g.config_level = c.config_level AND g.rn_1_2 = c.rn_1_2 AND g.rn_1 = c.rn_1 AND g.x >= c.left_edge
  JOIN zc_10_1_n1 b ON b.config_level = g.config_level AND b.rn_1_2 = g.rn_1_2 AND b.rn_1 = g.rn_1 AND b.bin = 1),
zo_10_1_n1 AS (
  SELECT f.config_level, f.rn_1_2, f.rn_1,
    CAST(row_number() OVER (PARTITION BY f.config_level, f.rn_1_2 ORDER BY f.cdf DESC, f.rn_1) AS INTEGER) AS series_rank
  FROM zf_10_1_n1 f JOIN (SELECT config_level, rn_1_2, max(x) AS xs FROM zf_10_1_n1 WHERE x < 2 GROUP BY config_level, rn_1_2) m
    ON m.config_level = f.config_level AND m.rn_1_2 = f.rn_1_2 AND f.x = m.xs),
curves_10_1_n1 AS (
  SELECT CAST(10 AS BIGINT) AS min_all, CAST(1 AS BIGINT) AS min_one, CAST(1 AS INTEGER) AS days_smoothing,
    CAST(f.config_level AS INTEGER) AS config_level, f.rn_1_2, f.x, f.rn_1, f.cdf, o.series_rank
  FROM zf_10_1_n1 f LEFT JOIN zo_10_1_n1 o USING (config_level, rn_1_2, rn_1)),
zp_10_1_n7 AS (
  SELECT a.config_level, a.rn AS rn_1, b.rn - a.rn AS rn_1_2,
    least(abs(a.rps - b.rps) / sqrt(a.rps_std * a.rps_std + b.rps_std * b.rps_std), 2.5) AS z
  FROM stats_10_1_n7 a JOIN stats_10_1_n7 b
    ON a.config_level = b.config_level AND a.date = b.date AND a.geo_continent IS NOT DISTINCT FROM b.geo_continent AND a.country_code IS NOT DISTINCT FROM b.country_code AND a.domain IS NOT DISTINCT FROM b.domain AND a.device_category IS NOT DISTINCT FROM b.device_category AND a.rtt_category IS NOT DISTINCT FROM b.rtt_category AND b.rn > a.rn AND b.rn - a.rn <= 4
  WHERE a.rps_std > 0 AND b.rps_std > 0 AND a.config_level BETWEEN 2 AND 7),
zr_10_1_n7 AS (
  SELECT config_level, rn_1_2, rn_1,
    CASE WHEN min(z) = max(z) THEN min(z) - 0.5 ELSE min(z) END AS lo,
    CASE WHEN min(z) = max(z) THEN max(z) + 0.5 ELSE max(z) END AS hi
  FROM zp_10_1_n7 GROUP BY config_level, rn_1_2, rn_1),
zb_10_1_n7 AS (
  SELECT r.config_level, r.rn_1_2, r.rn_1, r.lo, (r.hi - r.lo) / 100.0 AS w, CAST(t.b AS INTEGER) AS bin
  FROM zr_10_1_n7 r CROSS JOIN range(1, 101) t(b)),
zn_10_1_n7 AS (
  SELECT g.config_level, g.rn_1_2, g.rn_1, g.bin, g.lo + (g.bin - 1) * g.w AS left_edge, count(z.z) AS n
  FROM zb_10_1_n7 g LEFT JOIN zp_10_1_n7 z
    ON z.config_level = g.config_level AND z.rn_1_2 = g.rn_1_2 AND z.rn_1 = g.rn_1
   AND z.z >= g.lo + (g.bin - 1) * g.w AND (z.z < g.lo + g.bin * g.w OR g.bin = 100)
  GROUP BY g.config_level, g.rn_1_2, g.rn_1, g.bin, g.lo, g.w),
zc_10_1_n7 AS (
  SELECT config_level, rn_1_2, rn_1, bin, left_edge,
    CAST(sum(n) OVER (PARTITION BY config_level, rn_1_2, rn_1 ORDER BY bin) AS DOUBLE)
      / sum(n) OVER (PARTITION BY config_level, rn_1_2, rn_1) AS cdf
  FROM zn_10_1_n7),
zx_10_1_n7 AS (
  SELECT x.config_level, x.rn_1_2, x.x, r.rn_1
  FROM (SELECT DISTINCT config_level, rn_1_2, left_edge AS x FROM zc_10_1_n7) x
  JOIN (SELECT DISTINCT config_level, rn_1_2, rn_1 FROM zc_10_1_n7) r USING (config_level, rn_1_2)),
zf_10_1_n7 AS (
  SELECT g.config_level, g.rn_1_2, g.x, g.rn_1, coalesce(c.cdf, b.cdf) AS cdf
  FROM zx_10_1_n7 g ASOF LEFT JOIN zc_10_1_n7 c
    ON g.config_level = c.config_level AND g.rn_1_2 = c.rn_1_2 AND g.rn_1 = c.rn_1 AND g.x >= c.left_edge
  JOIN zc_10_1_n7 b ON b.config_level = g.config_level AND b.rn_1_2 = g.rn_1_2 AND b.rn_1 = g.rn_1 AND b.bin = 1),
zo_10_1_n7 AS (
  SELECT f.config_level, f.rn_1_2, f.rn_1,
    CAST(row_number() OVER (PARTITION BY f.config_level, f.rn_1_2 ORDER BY f.cdf DESC, f.rn_1) AS INTEGER) AS series_rank
  FROM zf_10_1_n7 f JOIN (SELECT config_level, rn_1_2, max(x) AS xs FROM zf_10_1_n7 WHERE x < 2 GROUP BY config_level, rn_1_2) m
    ON m.config_level = f.config_level AND m.rn_1_2 = f.rn_1_2 AND f.x = m.xs),
curves_10_1_n7 AS (
  SELECT CAST(10 AS BIGINT) AS min_all, CAST(1 AS BIGINT) AS min_one, CAST(7 AS INTEGER) AS days_smoothing,
    CAST(f.config_level AS INTEGER) AS config_level, f.rn_1_2, f.x, f.rn_1, f.cdf, o.series_rank
  FROM zf_10_1_n7 f LEFT JOIN zo_10_1_n7 o USING (config_level, rn_1_2, rn_1)),
zp_50_5_n1 AS (
  SELECT a.config_level, a.rn AS rn_1, b.rn - a.rn AS rn_1_2,
    least(abs(a.rps - b.rps) / sqrt(a.rps_std * a.rps_std + b.rps_std * b.rps_std), 2.5) AS z
  FROM stats_50_5_n1 a JOIN stats_50_5_n1 b
    ON a.config_level = b.config_level AND a.date = b.date AND a.geo_continent IS NOT DISTINCT FROM b.geo_continent AND a.country_code IS NOT DISTINCT FROM b.country_code AND a.domain IS NOT DISTINCT FROM b.domain AND a.device_category IS NOT DISTINCT FROM b.device_category AND a.rtt_category IS NOT DISTINCT FROM b.rtt_category AND b.rn > a.rn AND b.rn - a.rn <= 4
  WHERE a.rps_std > 0 AND b.rps_std > 0 AND a.config_level BETWEEN 2 AND 7),
zr_50_5_n1 AS (
  SELECT config_level, rn_1_2, rn_1,
    CASE WHEN min(z) = max(z) THEN min(z) - 0.5 ELSE min(z) END AS lo,
    CASE WHEN min(z) = max(z) THEN max(z) + 0.5 ELSE max(z) END AS hi
  FROM zp_50_5_n1 GROUP BY config_level, rn_1_2, rn_1),
zb_50_5_n1 AS (
  SELECT r.config_level, r.rn_1_2, r.rn_1, r.lo, (r.hi - r.lo) / 100.0 AS w, CAST(t.b AS INTEGER) AS bin
  FROM zr_50_5_n1 r CROSS JOIN range(1, 101) t(b)),
zn_50_5_n1 AS (
  SELECT g.config_level, g.rn_1_2, g.rn_1, g.bin, g.lo + (g.bin - 1) * g.w AS left_edge, count(z.z) AS n
  FROM zb_50_5_n1 g LEFT JOIN zp_50_5_n1 z
    ON z.config_level = g.config_level AND z.rn_1_2 = g.rn_1_2 AND z.rn_1 = g.rn_1
   AND z.z >= g.lo + (g.bin - 1) * g.w AND (z.z < g.lo + g.bin * g.w OR g.bin = 100)
  GROUP BY g.config_level, g.rn_1_2, g.rn_1, g.bin, g.lo, g.w),
zc_50_5_n1 AS (
  SELECT config_level, rn_1_2, rn_1, bin, left_edge,
    CAST(sum(n) OVER (PARTITION BY config_level, rn_1_2, rn_1 ORDER BY bin) AS DOUBLE)
      / sum(n) OVER (PARTITION BY config_level, rn_1_2, rn_1) AS cdf
  FROM zn_50_5_n1),
zx_50_5_n1 AS (
  SELECT x.config_level, x.rn_1_2, x.x, r.rn_1
  FROM (SELECT DISTINCT config_level, rn_1_2, left_edge AS x FROM zc_50_5_n1) x
  JOIN (SELECT DISTINCT config_level, rn_1_2, rn_1 FROM zc_50_5_n1) r USING (config_level, rn_1_2)),
zf_50_5_n1 AS (
  SELECT g.config_level, g.rn_1_2, g.x, g.rn_1, coalesce(c.cdf, b.cdf) AS cdf
  FROM zx_50_5_n1 g ASOF LEFT JOIN zc_50_5_n1 c
    ON g.config_level = c.config_level AND g.rn_1_2 = c.rn_1_2 AND g.rn_1 = c.rn_1 AND g.x >= c.left_edge
  JOIN zc_50_5_n1 b ON b.config_level = g.config_level AND b.rn_1_2 = g.rn_1_2 AND b.rn_1 = g.rn_1 AND b.bin = 1),
zo_50_5_n1 AS (
  SELECT f.config_level, f.rn_1_2, f.rn_1,
    CAST(row_number() OVER (PARTITION BY f.config_level, f.rn_1_2 ORDER BY f.cdf DESC, f.rn_1) AS INTEGER) AS series_rank
  FROM zf_50_5_n1 f JOIN (SELECT config_level, rn_1_2, max(x) AS xs FROM zf_50_5_n1 WHERE x < 2 GROUP BY config_level, rn_1_2) m
    ON m.config_level = f.config_level AND m.rn_1_2 = f.rn_1_2 AND f.x = m.xs),
curves_50_5_n1 AS (
  SELECT CAST(50 AS BIGINT) AS min_all, CAST(5 AS BIGINT) AS min_one, CAST(1 AS INTEGER) AS days_smoothing,
    CAST(f.config_level AS INTEGER) AS config_level, f.rn_1_2, f.x, f.rn_1, f.cdf, o.series_rank
  FROM zf_50_5_n1 f LEFT JOIN zo_50_5_n1 o USING (config_level, rn_1_2, rn_1)),
zp_50_5_n7 AS (
  SELECT a.config_level, a.rn AS rn_1, b.rn - a.rn AS rn_1_2,
    least(abs(a.rps - b.rps) / sqrt(a.rps_std * a.rps_std + b.rps_std * b.rps_std), 2.5) AS z
  FROM stats_50_5_n7 a JOIN stats_50_5_n7 b
    ON a.config_level = b.config_level AND a.date = b.date AND a.geo_continent IS NOT DISTINCT FROM b.geo_continent AND a.country_code IS NOT DISTINCT FROM b.country_code AND a.domain IS NOT DISTINCT FROM b.domain AND a.device_category IS NOT DISTINCT FROM b.device_category AND a.rtt_category IS NOT DISTINCT FROM b.rtt_category AND b.rn > a.rn AND b.rn - a.rn <= 4
  WHERE a.rps_std > 0 AND b.rps_std > 0 AND a.config_level BETWEEN 2 AND 7),
zr_50_5_n7 AS (
  SELECT config_level, rn_1_2, rn_1,
    CASE WHEN min(z) = max(z) THEN min(z) - 0.5 ELSE min(z) END AS lo,
    CASE WHEN min(z) = max(z) THEN max(z) + 0.5 ELSE max(z) END AS hi
  FROM zp_50_5_n7 GROUP BY config_level, rn_1_2, rn_1),
zb_50_5_n7 AS (
  SELECT r.config_level, r.rn_1_2, r.rn_1, r.lo, (r.hi - r.lo) / 100.0 AS w, CAST(t.b AS INTEGER) AS bin
  FROM zr_50_5_n7 r CROSS JOIN range(1, 101) t(b)),
zn_50_5_n7 AS (
  SELECT g.config_level, g.rn_1_2, g.rn_1, g.bin, g.lo + (g.bin - 1) * g.w AS left_edge, count(z.z) AS n
  FROM zb_50_5_n7 g LEFT JOIN zp_50_5_n7 z
    ON z.config_level = g.config_level AND z.rn_1_2 = g.rn_1_2 AND z.rn_1 = g.rn_1
   AND z.z >= g.lo + (g.bin - 1) * g.w AND (z.z < g.lo + g.bin * g.w OR g.bin = 100)
  GROUP BY g.config_level, g.rn_1_2, g.rn_1, g.bin, g.lo, g.w),
zc_50_5_n7 AS (
  SELECT config_level, rn_1_2, rn_1, bin, left_edge,
    CAST(sum(n) OVER (PARTITION BY config_level, rn_1_2, rn_1 ORDER BY bin) AS DOUBLE)
      / sum(n) OVER (PARTITION BY config_level, rn_1_2, rn_1) AS cdf
  FROM zn_50_5_n7),
zx_50_5_n7 AS (
  SELECT x.config_level, x.rn_1_2, x.x, r.rn_1
  FROM (SELECT DISTINCT config_level, rn_1_2, left_edge AS x FROM zc_50_5_n7) x
  JOIN (SELECT DISTINCT config_level, rn_1_2, rn_1 FROM zc_50_5_n7) r USING (config_level, rn_1_2)),
zf_50_5_n7 AS (
  SELECT g.config_level, g.rn_1_2, g.x, g.rn_1, coalesce(c.cdf, b.cdf) AS cdf
  FROM zx_50_5_n7 g ASOF LEFT JOIN zc_50_5_n7 c
    ON g.config_level = c.config_level AND g.rn_1_2 = c.rn_1_2 AND g.rn_1 = c.rn_1 AND g.x >= c.left_edge
  JOIN zc_50_5_n7 b ON b.config_level = g.config_level AND b.rn_1_2 = g.rn_1_2 AND b.rn_1 = g.rn_1 AND b.bin = 1),
zo_50_5_n7 AS (
  SELECT f.config_level, f.rn_1_2, f.rn_1,
    CAST(row_number() OVER (PARTITION BY f.config_level, f.rn_1_2 ORDER BY f.cdf DESC, f.rn_1) AS INTEGER) AS series_rank
  FROM zf_50_5_n7 f JOIN (SELECT config_level, rn_1_2, max(x) AS xs FROM zf_50_5_n7 WHERE x < 2 GROUP BY config_level, rn_1_2) m
    ON m.config_level = f.config_level AND m.rn_1_2 = f.rn_1_2 AND f.x = m.xs),
curves_50_5_n7 AS (
  SELECT CAST(50 AS BIGINT) AS min_all, CAST(5 AS BIGINT) AS min_one, CAST(7 AS INTEGER) AS days_smoothing,
    CAST(f.config_level AS INTEGER) AS config_level, f.rn_1_2, f.x, f.rn_1, f.cdf, o.series_rank
  FROM zf_50_5_n7 f LEFT JOIN zo_50_5_n7 o USING (config_level, rn_1_2, rn_1))
SELECT * FROM curves_10_1_n1
UNION ALL
SELECT * FROM curves_10_1_n7
UNION ALL
SELECT * FROM curves_50_5_n1
UNION ALL
SELECT * FROM curves_50_5_n7
