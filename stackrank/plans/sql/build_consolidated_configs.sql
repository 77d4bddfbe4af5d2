-- include: sample_consolidation
SELECT date, country_code, domain, device_category, rtt_category, CAST(config_level AS INTEGER) AS config_level, bidders FROM consolidated
