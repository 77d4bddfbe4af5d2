-- include: sample_chain
SELECT CAST(config_level AS INTEGER) AS config_level, date, bidder, geo_continent, country_code, domain, device_category, rtt_category, CAST(session_count AS BIGINT) AS session_count, revenue, revenue_sq FROM moments
