-- include: sample_chain
SELECT CAST(config_level AS INTEGER) AS config_level, date, bidder, geo_continent, country_code, domain,
  device_category, rtt_category,
  CAST(sum(session_count) OVER w AS BIGINT) AS session_count, sum(revenue) OVER w AS revenue,
  sum(revenue_sq) OVER w AS revenue_sq
FROM moments
WINDOW w AS (PARTITION BY config_level, bidder, geo_continent, country_code, domain, device_category, rtt_category
             ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
