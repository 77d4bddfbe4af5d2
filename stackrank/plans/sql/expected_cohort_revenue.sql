-- include: sample_scoring
SELECT date, geo_continent, country_code, domain, device_category, rtt_category, rps_sum, bidder_count, rn_avg, revenue, session_count_min, session_count_max FROM daily_revenue
