-- include: sample_chain
SELECT processing_date, config_level, date, bidder,
  CASE WHEN config_level >= 1 THEN geo_continent ELSE 'default' END AS geo_continent,
  CASE WHEN config_level >= 2 THEN country_code ELSE 'default' END AS country_code,
  CASE WHEN config_level >= 5 THEN domain ELSE 'default' END AS domain,
  CASE WHEN config_level IN (3, 4, 6, 7) THEN device_category ELSE 'default' END AS device_category,
  CASE WHEN config_level IN (4, 7) THEN rtt_category ELSE 'default' END AS rtt_category,
  session_count, all_bidder_session_count, revenue, rps, rps_std,
  CASE WHEN rps_std = 0 THEN 0.0 ELSE rps / rps_std END AS rps_z_score, rn
FROM stats
