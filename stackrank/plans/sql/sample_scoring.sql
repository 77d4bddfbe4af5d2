-- include: sample_chain
,
kept_eval AS (
  SELECT m.*, sum(session_count) OVER (PARTITION BY config_level, date, geo_continent, country_code, domain, device_category, rtt_category) AS all_bidder_session_count
  FROM moments m WHERE session_count > 1 AND date >= (SELECT min(date) FROM facts)),
stats_eval0 AS (SELECT *, revenue / session_count AS m FROM kept_eval WHERE all_bidder_session_count > 10),
stats_eval AS (
  SELECT config_level, date, bidder, geo_continent, country_code, domain, device_category, rtt_category,
    1000 * m AS rps, CAST(row_number() OVER (PARTITION BY config_level, date, geo_continent, country_code, domain, device_category, rtt_category ORDER BY 1000 * m DESC, bidder ASC) AS INTEGER) AS rn
  FROM stats_eval0),
profiles AS (
  SELECT CAST(config_level AS INTEGER) AS config_level, date, geo_continent, country_code, domain, device_category,
    rtt_category, list({'bidder': bidder, 'rps': rps, 'rn': rn} ORDER BY rn) AS bidder_rps
  FROM stats_eval GROUP BY config_level, date, geo_continent, country_code, domain, device_category, rtt_category),
mtraffic AS (
  SELECT t.*, c.geo_country, c.geo_continent FROM traffic t JOIN continents c ON c.geo_country = t.country_code),
daily_assign_cand AS (
  SELECT t.date, t.country_code, t.domain, t.device_category, t.rtt_category, c.config_level, c.bidders
  FROM mtraffic t JOIN configs c ON c.date = t.date - 1 AND ((c.config_level = 0)
       OR (c.config_level = 1 AND c.geo_continent = t.geo_continent)
       OR (c.config_level = 2 AND c.geo_continent = t.geo_continent AND c.country_code = t.country_code)
       OR (c.config_level = 3 AND c.geo_continent = t.geo_continent AND c.country_code = t.country_code AND c.device_category = t.device_category)
       OR (c.config_level = 4 AND c.geo_continent = t.geo_continent AND c.country_code = t.country_code AND c.device_category = t.device_category AND c.rtt_category = t.rtt_category)
       OR (c.config_level = 5 AND c.geo_continent = t.geo_continent AND c.country_code = t.country_code AND c.domain = t.domain)
       OR (c.config_level = 6 AND c.geo_continent = t.geo_continent AND c.country_code = t.country_code AND c.domain = t.domain AND c.device_category = t.device_category)
       OR (c.config_level = 7 AND c.geo_continent = t.geo_continent AND c.country_code = t.country_code AND c.domain = t.domain AND c.device_category = t.device_category AND c.rtt_category = t.rtt_category))),
daily_assign_best AS (
  SELECT date, country_code, domain, device_category, rtt_category, max(config_level) AS lvl
  FROM daily_assign_cand GROUP BY date, country_code, domain, device_category, rtt_category),
daily_assign AS (
  SELECT t.date, t.date - 1 AS date_config, t.geo_country, t.geo_continent, t.country_code, t.domain,
    t.device_category, t.rtt_category, t.session_count, CAST(b.lvl AS INTEGER) AS config_level, c.bidders
  FROM mtraffic t
  LEFT JOIN daily_assign_best b ON b.date = t.date AND b.country_code IS NOT DISTINCT FROM t.country_code AND b.domain IS NOT DISTINCT FROM t.domain AND b.device_category IS NOT DISTINCT FROM t.device_category AND b.rtt_category IS NOT DISTINCT FROM t.rtt_category
  LEFT JOIN daily_assign_cand c ON c.date = t.date AND c.country_code IS NOT DISTINCT FROM t.country_code AND c.domain IS NOT DISTINCT FROM t.domain AND c.device_category IS NOT DISTINCT FROM t.device_category AND c.rtt_category IS NOT DISTINCT FROM t.rtt_category AND c.config_level = b.lvl),
coarse_assign_cand AS (
  SELECT t.date, t.country_code, t.domain, t.device_category, t.rtt_category, c.config_level, c.bidders
  FROM mtraffic t JOIN configs c ON c.date = t.date - 1 AND ((c.config_level = 0)
       OR (c.config_level = 1 AND c.geo_continent = t.geo_continent))),
coarse_assign_best AS (
  SELECT date, country_code, domain, device_category, rtt_category, max(config_level) AS lvl
  FROM coarse_assign_cand GROUP BY date, country_code, domain, device_category, rtt_category),
coarse_assign AS (
  SELECT t.date, t.date - 1 AS date_config, t.geo_country, t.geo_continent, t.country_code, t.domain,
    t.device_category, t.rtt_category, t.session_count, CAST(b.lvl AS INTEGER) AS config_level, c.bidders
  FROM mtraffic t
  LEFT JOIN coarse_assign_best b ON b.date = t.date AND b.country_code IS NOT DISTINCT FROM t.country_code AND b.domain IS NOT DISTINCT FROM t.domain AND b.device_category IS NOT DISTINCT FROM t.device_category AND b.rtt_category IS NOT DISTINCT FROM t.rtt_category
  LEFT JOIN coarse_assign_cand c ON c.date = t.date AND c.country_code IS NOT DISTINCT FROM t.country_code AND c.domain IS NOT DISTINCT FROM t.domain AND c.device_category IS NOT DISTINCT FROM t.device_category AND c.rtt_category IS NOT DISTINCT FROM t.rtt_category AND c.config_level = b.lvl),
daily_revenue_pcand AS (
  SELECT a.*, p.config_level AS plevel, p.bidder_rps
  FROM daily_assign a JOIN profiles p ON p.date = a.date AND ((p.config_level = 0)
       OR (p.config_level = 1 AND p.geo_continent = a.geo_continent)
       OR (p.config_level = 2 AND p.geo_continent = a.geo_continent AND p.country_code = a.country_code)
       OR (p.config_level = 3 AND p.geo_continent = a.geo_continent AND p.country_code = a.country_code AND p.device_category = a.device_category)
       OR (p.config_level = 4 AND p.geo_continent = a.geo_continent AND p.country_code = a.country_code AND p.device_category = a.device_category AND p.rtt_category = a.rtt_category)
       OR (p.config_level = 5 AND p.geo_continent = a.geo_continent AND p.country_code = a.country_code AND p.domain = a.domain)
       OR (p.config_level = 6 AND p.geo_continent = a.geo_continent AND p.country_code = a.country_code AND p.domain = a.domain AND p.device_category = a.device_category)
       OR (p.config_level = 7 AND p.geo_continent = a.geo_continent AND p.country_code = a.country_code AND p.domain = a.domain AND p.device_category = a.device_category AND p.rtt_category = a.rtt_category))),
daily_revenue_pbest AS (
  SELECT date, country_code, domain, device_category, rtt_category, max(plevel) AS plevel
  FROM daily_revenue_pcand GROUP BY date, country_code, domain, device_category, rtt_category),
daily_revenue_parts AS (
  SELECT c.date, c.geo_continent, c.country_code, c.domain, c.device_category, c.rtt_category, c.session_count,
    c.bidders, unnest(c.bidder_rps) AS e
  FROM daily_revenue_pcand c JOIN daily_revenue_pbest b ON b.date = c.date AND b.country_code IS NOT DISTINCT FROM c.country_code AND b.domain IS NOT DISTINCT FROM c.domain AND b.device_category IS NOT DISTINCT FROM c.device_category AND b.rtt_category IS NOT DISTINCT FROM c.rtt_category AND b.plevel = c.plevel),
daily_revenue AS (
  SELECT date, geo_continent, country_code, domain, device_category, rtt_category,
    sum(e.rps) AS rps_sum, count(*) AS bidder_count, avg(e.rn) AS rn_avg,
    sum(e.rps * session_count) / 1000 AS revenue,
    min(session_count) AS session_count_min, max(session_count) AS session_count_max
  FROM daily_revenue_parts WHERE list_contains(bidders, e.bidder)
  GROUP BY date, geo_continent, country_code, domain, device_category, rtt_category),
coarse_revenue_pcand AS (
  SELECT a.*, p.config_level AS plevel, p.bidder_rps
  FROM coarse_assign a JOIN profiles p ON p.date = a.date AND ((p.config_level = 0)
       OR (p.config_level = 1 AND p.geo_continent = a.geo_continent)
       OR (p.config_level = 2 AND p.geo_continent = a.geo_continent AND p.country_code = a.country_code)
       OR (p.config_level = 3 AND p.geo_continent = a.geo_continent AND p.country_code = a.country_code AND p.device_category = a.device_category)
       OR (p.config_level = 4 AND p.geo_continent = a.geo_continent AND p.country_code = a.country_code AND p.device_category = a.device_category AND p.rtt_category = a.rtt_category)
       OR (p.config_level = 5 AND p.geo_continent = a.geo_continent AND p.country_code = a.country_code AND p.domain = a.domain)
       OR (p.config_level = 6 AND p.geo_continent = a.geo_continent AND p.country_code = a.country_code AND p.domain = a.domain AND p.device_category = a.device_category)
       OR (p.config_level = 7 AND p.geo_continent = a.geo_continent AND p.country_code = a.country_code AND p.domain = a.domain AND p.device_category = a.device_category AND p.rtt_category = a.rtt_category))),
coarse_revenue_pbest AS (
  SELECT date, country_code, domain, device_category, rtt_category, max(plevel) AS plevel
  FROM coarse_revenue_pcand GROUP BY date, country_code, domain, device_category, rtt_category),
coarse_revenue_parts AS (
  SELECT c.date, c.geo_continent, c.country_code, c.domain, c.device_category, c.rtt_category, c.session_count,
    c.bidders, unnest(c.bidder_rps) AS e
  FROM coarse_revenue_pcand c JOIN coarse_revenue_pbest b ON b.date = c.date AND b.country_code IS NOT DISTINCT FROM c.country_code AND b.domain IS NOT DISTINCT FROM c.domain AND b.device_category IS NOT DISTINCT FROM c.device_category AND b.rtt_category IS NOT DISTINCT FROM c.rtt_category AND b.plevel = c.plevel),
coarse_revenue AS (
  SELECT date, geo_continent, country_code, domain, device_category, rtt_category,
    sum(e.rps) AS rps_sum, count(*) AS bidder_count, avg(e.rn) AS rn_avg,
    sum(e.rps * session_count) / 1000 AS revenue,
    min(session_count) AS session_count_min, max(session_count) AS session_count_max
  FROM coarse_revenue_parts WHERE list_contains(bidders, e.bidder)
  GROUP BY date, geo_continent, country_code, domain, device_category, rtt_category)
