-- include: sample_chain
SELECT config_level, date, geo_continent, country_code, domain, device_category, rtt_category, array_to_string(list_sort(list(bidder)), ',') AS bidders FROM stats WHERE rn <= 3 GROUP BY config_level, date, geo_continent, country_code, domain, device_category, rtt_category
