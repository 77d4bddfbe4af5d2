-- include: sample_periods
SELECT config_level, period_start, geo_continent, country_code, domain, device_category, bidders FROM pconfigs WHERE period = 'month'
