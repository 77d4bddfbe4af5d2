-- include: sample_chain
,
cs AS (
  SELECT config_level, date, geo_continent, country_code, domain, device_category, rtt_category,
    array_to_string(list_sort(list(bidder)), ',') AS bidders
  FROM stats WHERE rn <= 3
  GROUP BY config_level, date, geo_continent, country_code, domain, device_category, rtt_category),
prev AS (
  SELECT x.*, p.bidders AS prev_bidders, p.date IS NOT NULL AS adjacent
  FROM cs x LEFT JOIN cs p
    ON p.config_level = x.config_level AND p.date = x.date - 1
   AND p.geo_continent IS NOT DISTINCT FROM x.geo_continent AND p.country_code IS NOT DISTINCT FROM x.country_code
   AND p.domain IS NOT DISTINCT FROM x.domain AND p.device_category IS NOT DISTINCT FROM x.device_category
   AND p.rtt_category IS NOT DISTINCT FROM x.rtt_category)
SELECT CAST(config_level AS INTEGER) AS config_level, count(*) AS cohort_days,
  CAST(sum(CASE WHEN adjacent THEN 1 ELSE 0 END) AS BIGINT) AS comparisons,
  CAST(sum(CASE WHEN adjacent AND bidders <> prev_bidders THEN 1 ELSE 0 END) AS BIGINT) AS changes,
  CAST(sum(CASE WHEN adjacent AND bidders <> prev_bidders THEN 1 ELSE 0 END) AS DOUBLE)
    / nullif(sum(CASE WHEN adjacent THEN 1 ELSE 0 END), 0) AS churn_rate
FROM prev GROUP BY config_level
