-- include: sample_chain
SELECT a.config_level, a.rn AS rn_1, b.rn - a.rn AS rn_1_2,
  abs(a.rps - b.rps) / sqrt(a.rps_std * a.rps_std + b.rps_std * b.rps_std) AS z_score
FROM stats a JOIN stats b
  ON a.config_level = b.config_level AND a.date = b.date AND a.geo_continent IS NOT DISTINCT FROM b.geo_continent AND a.country_code IS NOT DISTINCT FROM b.country_code AND a.domain IS NOT DISTINCT FROM b.domain AND a.device_category IS NOT DISTINCT FROM b.device_category AND a.rtt_category IS NOT DISTINCT FROM b.rtt_category
  AND b.rn > a.rn AND b.rn - a.rn <= 4
WHERE a.rps_std > 0 AND b.rps_std > 0
