-- include: sample_periods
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
p_week AS (SELECT * FROM pconfigs WHERE period = 'week'),
week_assign_cand AS (
  SELECT t.date, t.country_code, t.domain, t.device_category, t.rtt_category, c.config_level, c.bidders
  FROM mtraffic t JOIN p_week c ON c.period_start = CAST((t.date - CAST(dayofweek(t.date) AS INTEGER)) - 7 AS DATE) AND ((c.config_level IN (3) AND c.domain = t.domain)
       OR (c.config_level IN (2) AND c.geo_continent = t.geo_continent AND c.country_code = t.country_code)
       OR (c.config_level IN (1) AND c.geo_continent = t.geo_continent)
       OR (c.config_level IN (0)))),
week_assign_best AS (
  SELECT date, country_code, domain, device_category, rtt_category, max(config_level) AS lvl
  FROM week_assign_cand GROUP BY date, country_code, domain, device_category, rtt_category),
week_assign AS (
  SELECT t.date, CAST((t.date - CAST(dayofweek(t.date) AS INTEGER)) - 7 AS DATE) AS date_config, t.geo_country, t.geo_continent, t.country_code, t.domain,
    t.device_category, t.rtt_category, t.session_count, CAST(b.lvl AS INTEGER) AS config_level, c.bidders
  FROM mtraffic t
  LEFT JOIN week_assign_best b ON b.date = t.date AND b.country_code IS NOT DISTINCT FROM t.country_code AND b.domain IS NOT DISTINCT FROM t.domain AND b.device_category IS NOT DISTINCT FROM t.device_category AND b.rtt_category IS NOT DISTINCT FROM t.rtt_category
  LEFT JOIN week_assign_cand c ON c.date = t.date AND c.country_code IS NOT DISTINCT FROM t.country_code AND c.domain IS NOT DISTINCT FROM t.domain AND c.device_category IS NOT DISTINCT FROM t.device_category AND c.rtt_category IS NOT DISTINCT FROM t.rtt_category AND c.config_level = b.lvl),
week_revenue_pcand AS (
  SELECT a.*, p.config_level AS plevel, p.bidder_rps
  FROM week_assign a JOIN profiles p ON p.date = a.date AND ((p.config_level IN (0))
       OR (p.config_level IN (1) AND p.geo_continent = a.geo_continent)
       OR (p.config_level IN (2) AND p.geo_continent = a.geo_continent AND p.country_code = a.country_code)
       OR (p.config_level IN (3) AND p.geo_continent = a.geo_continent AND p.country_code = a.country_code AND p.device_category = a.device_category)
       OR (p.config_level IN (4) AND p.geo_continent = a.geo_continent AND p.country_code = a.country_code AND p.device_category = a.device_category AND p.rtt_category = a.rtt_category)
       OR (p.config_level IN (5) AND p.geo_continent = a.geo_continent AND p.country_code = a.country_code AND p.domain = a.domain)
       OR (p.config_level IN (6) AND p.geo_continent = a.geo_continent AND p.country_code = a.country_code AND p.domain = a.domain AND p.device_category = a.device_category)
       OR (p.config_level IN (7) AND p.geo_continent = a.geo_continent AND p.country_code = a.country_code AND p.domain = a.domain AND p.device_category = a.device_category AND p.rtt_category = a.rtt_category))),
week_revenue_pbest AS (
  SELECT date, country_code, domain, device_category, rtt_category, max(plevel) AS plevel
  FROM week_revenue_pcand GROUP BY date, country_code, domain, device_category, rtt_category),
week_revenue_parts AS (
  SELECT c.date, c.geo_continent, c.country_code, c.domain, c.device_category, c.rtt_category, c.session_count,
    c.bidders, unnest(c.bidder_rps) AS e
  FROM week_revenue_pcand c JOIN week_revenue_pbest b ON b.date = c.date AND b.country_code IS NOT DISTINCT FROM c.country_code AND b.domain IS NOT DISTINCT FROM c.domain AND b.device_category IS NOT DISTINCT FROM c.device_category AND b.rtt_category IS NOT DISTINCT FROM c.rtt_category AND b.plevel = c.plevel),
week_revenue AS (
  SELECT date, geo_continent, country_code, domain, device_category, rtt_category,
    sum(e.rps) AS rps_sum, count(*) AS bidder_count, avg(e.rn) AS rn_avg,
    sum(e.rps * session_count) / 1000 AS revenue,
    min(session_count) AS session_count_min, max(session_count) AS session_count_max
  FROM week_revenue_parts WHERE list_contains(bidders, e.bidder)
  GROUP BY date, geo_continent, country_code, domain, device_category, rtt_category),
p_month AS (SELECT * FROM pconfigs WHERE period = 'month'),
month_assign_cand AS (
  SELECT t.date, t.country_code, t.domain, t.device_category, t.rtt_category, c.config_level, c.bidders
  FROM mtraffic t JOIN p_month c ON c.period_start = CAST(CAST(date_trunc('month', t.date) AS DATE) - INTERVAL 1 MONTH AS DATE) AND ((c.config_level IN (5) AND c.geo_continent = t.geo_continent AND c.country_code = t.country_code AND c.domain = t.domain)
       OR (c.config_level IN (4) AND c.domain = t.domain)
       OR (c.config_level IN (3) AND c.geo_continent = t.geo_continent AND c.country_code = t.country_code AND c.device_category = t.device_category)
       OR (c.config_level IN (2) AND c.geo_continent = t.geo_continent AND c.country_code = t.country_code)
       OR (c.config_level IN (1) AND c.geo_continent = t.geo_continent)
       OR (c.config_level IN (0)))),
month_assign_best AS (
  SELECT date, country_code, domain, device_category, rtt_category, max(config_level) AS lvl
  FROM month_assign_cand GROUP BY date, country_code, domain, device_category, rtt_category),
month_assign AS (
  SELECT t.date, CAST(CAST(date_trunc('month', t.date) AS DATE) - INTERVAL 1 MONTH AS DATE) AS date_config, t.geo_country, t.geo_continent, t.country_code, t.domain,
    t.device_category, t.rtt_category, t.session_count, CAST(b.lvl AS INTEGER) AS config_level, c.bidders
  FROM mtraffic t
  LEFT JOIN month_assign_best b ON b.date = t.date AND b.country_code IS NOT DISTINCT FROM t.country_code AND b.domain IS NOT DISTINCT FROM t.domain AND b.device_category IS NOT DISTINCT FROM t.device_category AND b.rtt_category IS NOT DISTINCT FROM t.rtt_category
  LEFT JOIN month_assign_cand c ON c.date = t.date AND c.country_code IS NOT DISTINCT FROM t.country_code AND c.domain IS NOT DISTINCT FROM t.domain AND c.device_category IS NOT DISTINCT FROM t.device_category AND c.rtt_category IS NOT DISTINCT FROM t.rtt_category AND c.config_level = b.lvl),
month_revenue_pcand AS (
  SELECT a.*, p.config_level AS plevel, p.bidder_rps
  FROM month_assign a JOIN profiles p ON p.date = a.date AND ((p.config_level IN (0))
       OR (p.config_level IN (1) AND p.geo_continent = a.geo_continent)
       OR (p.config_level IN (2) AND p.geo_continent = a.geo_continent AND p.country_code = a.country_code)
       OR (p.config_level IN (3) AND p.geo_continent = a.geo_continent AND p.country_code = a.country_code AND p.device_category = a.device_category)
       OR (p.config_level IN (4) AND p.geo_continent = a.geo_continent AND p.country_code = a.country_code AND p.device_category = a.device_category AND p.rtt_category = a.rtt_category)
       OR (p.config_level IN (5) AND p.geo_continent = a.geo_continent AND p.country_code = a.country_code AND p.domain = a.domain)
       OR (p.config_level IN (6) AND p.geo_continent = a.geo_continent AND p.country_code = a.country_code AND p.domain = a.domain AND p.device_category = a.device_category)
       OR (p.config_level IN (7) AND p.geo_continent = a.geo_continent AND p.country_code = a.country_code AND p.domain = a.domain AND p.device_category = a.device_category AND p.rtt_category = a.rtt_category))),
month_revenue_pbest AS (
  SELECT date, country_code, domain, device_category, rtt_category, max(plevel) AS plevel
  FROM month_revenue_pcand GROUP BY date, country_code, domain, device_category, rtt_category),
month_revenue_parts AS (
  SELECT c.date, c.geo_continent, c.country_code, c.domain, c.device_category, c.rtt_category, c.session_count,
    c.bidders, unnest(c.bidder_rps) AS e
  FROM month_revenue_pcand c JOIN month_revenue_pbest b ON b.date = c.date AND b.country_code IS NOT DISTINCT FROM c.country_code AND b.domain IS NOT DISTINCT FROM c.domain AND b.device_category IS NOT DISTINCT FROM c.device_category AND b.rtt_category IS NOT DISTINCT FROM c.rtt_category AND b.plevel = c.plevel),
month_revenue AS (
  SELECT date, geo_continent, country_code, domain, device_category, rtt_category,
    sum(e.rps) AS rps_sum, count(*) AS bidder_count, avg(e.rn) AS rn_avg,
    sum(e.rps * session_count) / 1000 AS revenue,
    min(session_count) AS session_count_min, max(session_count) AS session_count_max
  FROM month_revenue_parts WHERE list_contains(bidders, e.bidder)
  GROUP BY date, geo_continent, country_code, domain, device_category, rtt_category),
p_quarter AS (SELECT * FROM pconfigs WHERE period = 'quarter'),
quarter_assign_cand AS (
  SELECT t.date, t.country_code, t.domain, t.device_category, t.rtt_category, c.config_level, c.bidders
  FROM mtraffic t JOIN p_quarter c ON c.period_start = CAST(CAST(date_trunc('quarter', t.date) AS DATE) - INTERVAL 3 MONTH AS DATE) AND ((c.config_level IN (5) AND c.geo_continent = t.geo_continent AND c.country_code = t.country_code AND c.domain = t.domain)
       OR (c.config_level IN (4) AND c.domain = t.domain)
       OR (c.config_level IN (3) AND c.geo_continent = t.geo_continent AND c.country_code = t.country_code AND c.device_category = t.device_category)
       OR (c.config_level IN (2) AND c.geo_continent = t.geo_continent AND c.country_code = t.country_code)
       OR (c.config_level IN (1) AND c.geo_continent = t.geo_continent)
       OR (c.config_level IN (0)))),
quarter_assign_best AS (
  SELECT date, country_code, domain, device_category, rtt_category, max(config_level) AS lvl
  FROM quarter_assign_cand GROUP BY date, country_code, domain, device_category, rtt_category),
quarter_assign AS (
  SELECT t.date, CAST(CAST(date_trunc('quarter', t.date) AS DATE) - INTERVAL 3 MONTH AS DATE) AS date_config, t.geo_country, t.geo_continent, t.country_code, t.domain,
    t.device_category, t.rtt_category, t.session_count, CAST(b.lvl AS INTEGER) AS config_level, c.bidders
  FROM mtraffic t
  LEFT JOIN quarter_assign_best b ON b.date = t.date AND b.country_code IS NOT DISTINCT FROM t.country_code AND b.domain IS NOT DISTINCT FROM t.domain AND b.device_category IS NOT DISTINCT FROM t.device_category AND b.rtt_category IS NOT DISTINCT FROM t.rtt_category
  LEFT JOIN quarter_assign_cand c ON c.date = t.date AND c.country_code IS NOT DISTINCT FROM t.country_code AND c.domain IS NOT DISTINCT FROM t.domain AND c.device_category IS NOT DISTINCT FROM t.device_category AND c.rtt_category IS NOT DISTINCT FROM t.rtt_category AND c.config_level = b.lvl),
quarter_revenue_pcand AS (
  SELECT a.*, p.config_level AS plevel, p.bidder_rps
  FROM quarter_assign a JOIN profiles p ON p.date = a.date AND ((p.config_level IN (0))
       OR (p.config_level IN (1) AND p.geo_continent = a.geo_continent)
       OR (p.config_level IN (2) AND p.geo_continent = a.geo_continent AND p.country_code = a.country_code)
       OR (p.config_level IN (3) AND p.geo_continent = a.geo_continent AND p.country_code = a.country_code AND p.device_category = a.device_category)
       OR (p.config_level IN (4) AND p.geo_continent = a.geo_continent AND p.country_code = a.country_code AND p.device_category = a.device_category AND p.rtt_category = a.rtt_category)
       OR (p.config_level IN (5) AND p.geo_continent = a.geo_continent AND p.country_code = a.country_code AND p.domain = a.domain)
       OR (p.config_level IN (6) AND p.geo_continent = a.geo_continent AND p.country_code = a.country_code AND p.domain = a.domain AND p.device_category = a.device_category)
       OR (p.config_level IN (7) AND p.geo_continent = a.geo_continent AND p.country_code = a.country_code AND p.domain = a.domain AND p.device_category = a.device_category AND p.rtt_category = a.rtt_category))),
quarter_revenue_pbest AS (
  SELECT date, country_code, domain, device_category, rtt_category, max(plevel) AS plevel
  FROM quarter_revenue_pcand GROUP BY date, country_code, domain, device_category, rtt_category),
quarter_revenue_parts AS (
  SELECT c.date, c.geo_continent, c.country_code, c.domain, c.device_category, c.rtt_category, c.session_count,
    c.bidders, unnest(c.bidder_rps) AS e
  FROM quarter_revenue_pcand c JOIN quarter_revenue_pbest b ON b.date = c.date AND b.country_code IS NOT DISTINCT FROM c.country_code AND b.domain IS NOT DISTINCT FROM c.domain AND b.device_category IS NOT DISTINCT FROM c.device_category AND b.rtt_category IS NOT DISTINCT FROM c.rtt_category AND b.plevel = c.plevel),
quarter_revenue AS (
  SELECT date, geo_continent, country_code, domain, device_category, rtt_category,
    sum(e.rps) AS rps_sum, count(*) AS bidder_count, avg(e.rn) AS rn_avg,
    sum(e.rps * session_count) / 1000 AS revenue,
    min(session_count) AS session_count_min, max(session_count) AS session_count_max
  FROM quarter_revenue_parts WHERE list_contains(bidders, e.bidder)
  GROUP BY date, geo_continent, country_code, domain, device_category, rtt_category)
