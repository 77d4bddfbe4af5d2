-- include: sample_scoring
SELECT date, date_config, geo_country, geo_continent, country_code, domain, device_category, rtt_category, session_count, config_level, bidders FROM coarse_assign
