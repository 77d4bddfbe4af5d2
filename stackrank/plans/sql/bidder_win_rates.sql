-- include: sample_chain
,
wr AS (
  SELECT 0 AS config_level, date, bidder, CAST(NULL AS VARCHAR) AS geo_continent, CAST(NULL AS VARCHAR) AS country_code, CAST(NULL AS VARCHAR) AS domain, CAST(NULL AS VARCHAR) AS device_category, CAST(NULL AS VARCHAR) AS rtt_category, sum(session_count) AS n, sum(wins) AS w, sum(revenue) AS r
  FROM ef WHERE TRUE GROUP BY date, bidder
  UNION ALL
  SELECT 1 AS config_level, date, bidder, geo_continent, CAST(NULL AS VARCHAR) AS country_code, CAST(NULL AS VARCHAR) AS domain, CAST(NULL AS VARCHAR) AS device_category, CAST(NULL AS VARCHAR) AS rtt_category, sum(session_count) AS n, sum(wins) AS w, sum(revenue) AS r
  FROM ef WHERE length(geo_continent) > 0 GROUP BY date, bidder, geo_continent
  UNION ALL
  SELECT 2 AS config_level, date, bidder, geo_continent, country_code, CAST(NULL AS VARCHAR) AS domain, CAST(NULL AS VARCHAR) AS device_category, CAST(NULL AS VARCHAR) AS rtt_category, sum(session_count) AS n, sum(wins) AS w, sum(revenue) AS r
  FROM ef WHERE length(geo_continent) > 0 AND length(country_code) > 0 GROUP BY date, bidder, geo_continent, country_code
  UNION ALL
  SELECT 3 AS config_level, date, bidder, geo_continent, country_code, CAST(NULL AS VARCHAR) AS domain, device_category, CAST(NULL AS VARCHAR) AS rtt_category, sum(session_count) AS n, sum(wins) AS w, sum(revenue) AS r
  FROM ef WHERE length(geo_continent) > 0 AND length(country_code) > 0 AND length(device_category) > 0 GROUP BY date, bidder, geo_continent, country_code, device_category
  UNION ALL
  SELECT 4 AS config_level, date, bidder, geo_continent, country_code, CAST(NULL AS VARCHAR) AS domain, device_category, rtt_category, sum(session_count) AS n, sum(wins) AS w, sum(revenue) AS r
  FROM ef WHERE length(geo_continent) > 0 AND length(country_code) > 0 AND length(device_category) > 0 AND length(rtt_category) > 0 GROUP BY date, bidder, geo_continent, country_code, device_category, rtt_category
  UNION ALL
  SELECT 5 AS config_level, date, bidder, geo_continent, country_code, domain, CAST(NULL AS VARCHAR) AS device_category, CAST(NULL AS VARCHAR) AS rtt_category, sum(session_count) AS n, sum(wins) AS w, sum(revenue) AS r
  FROM ef WHERE length(geo_continent) > 0 AND length(country_code) > 0 AND length(domain) > 0 GROUP BY date, bidder, geo_continent, country_code, domain
  UNION ALL
  SELECT 6 AS config_level, date, bidder, geo_continent, country_code, domain, device_category, CAST(NULL AS VARCHAR) AS rtt_category, sum(session_count) AS n, sum(wins) AS w, sum(revenue) AS r
  FROM ef WHERE length(geo_continent) > 0 AND length(country_code) > 0 AND length(domain) > 0 AND length(device_category) > 0 GROUP BY date, bidder, geo_continent, country_code, domain, device_category
  UNION ALL
  SELECT 7 AS config_level, date, bidder, geo_continent, country_code, domain, device_category, rtt_category, sum(session_count) AS n, sum(wins) AS w, sum(revenue) AS r
  FROM ef WHERE length(geo_continent) > 0 AND length(country_code) > 0 AND length(domain) > 0 AND length(device_category) > 0 AND length(rtt_category) > 0 GROUP BY date, bidder, geo_continent, country_code, domain, device_category, rtt_category)
SELECT CAST(config_level AS INTEGER) AS config_level, date, bidder, geo_continent, country_code, domain, device_category,
  rtt_category, CAST(n AS BIGINT) AS session_count, CAST(w AS BIGINT) AS wins,
  CAST(w AS DOUBLE) / nullif(CAST(n AS DOUBLE), 0) AS win_rate, r / nullif(CAST(w AS DOUBLE), 0) AS revenue_per_win
FROM wr
