-- include: sample_periods
SELECT period, config_level, period_start, geo_continent, country_code, domain, device_category, CAST(session_count AS BIGINT) AS session_count FROM ptraffic
