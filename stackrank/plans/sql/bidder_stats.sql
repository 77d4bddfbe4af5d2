-- include: sample_chain
SELECT processing_date, config_level, date, bidder, geo_continent, country_code, domain, device_category, rtt_category, session_count, all_bidder_session_count, revenue, rps, rps_std, CASE WHEN rps_std = 0 THEN 0.0 ELSE rps / rps_std END AS rps_z_score, rn FROM stats
