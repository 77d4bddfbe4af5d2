-- include: sample_consolidation
,
pf_week AS (
  SELECT f.*, c.geo_continent, f.date - CAST(dayofweek(f.date) AS INTEGER) AS period_start
  FROM facts f LEFT JOIN continents c ON c.geo_country = f.country_code
  WHERE f.status = 'client' AND f.bidder IS NOT NULL
    AND f.bidder NOT IN ('amazon', 'preGAMAuction', 'seedtag', 'justpremium', 'sonobi')
    AND f.country_code IS NOT NULL AND length(f.country_code) > 0),
pt_week AS (
  SELECT t.*, c.geo_continent, t.date - CAST(dayofweek(t.date) AS INTEGER) AS period_start
  FROM traffic t LEFT JOIN continents c ON c.geo_country = t.country_code
  WHERE t.country_code IS NOT NULL AND length(t.country_code) > 0),
pf_month AS (
  SELECT f.*, c.geo_continent, CAST(date_trunc('month', f.date) AS DATE) AS period_start
  FROM facts f LEFT JOIN continents c ON c.geo_country = f.country_code
  WHERE f.status = 'client' AND f.bidder IS NOT NULL
    AND f.bidder NOT IN ('amazon', 'preGAMAuction', 'seedtag', 'justpremium', 'sonobi')
    AND f.country_code IS NOT NULL AND length(f.country_code) > 0),
pt_month AS (
  SELECT t.*, c.geo_continent, CAST(date_trunc('month', t.date) AS DATE) AS period_start
  FROM traffic t LEFT JOIN continents c ON c.geo_country = t.country_code
  WHERE t.country_code IS NOT NULL AND length(t.country_code) > 0),
pf_quarter AS (
  SELECT f.*, c.geo_continent, CAST(date_trunc('quarter', f.date) AS DATE) AS period_start
  FROM facts f LEFT JOIN continents c ON c.geo_country = f.country_code
  WHERE f.status = 'client' AND f.bidder IS NOT NULL
    AND f.bidder NOT IN ('amazon', 'preGAMAuction', 'seedtag', 'justpremium', 'sonobi')
    AND f.country_code IS NOT NULL AND length(f.country_code) > 0),
pt_quarter AS (
  SELECT t.*, c.geo_continent, CAST(date_trunc('quarter', t.date) AS DATE) AS period_start
  FROM traffic t LEFT JOIN continents c ON c.geo_country = t.country_code
  WHERE t.country_code IS NOT NULL AND length(t.country_code) > 0),
supported AS (
  SELECT 'week' AS period, 0 AS config_level, period_start, CAST(NULL AS VARCHAR) AS geo_continent, CAST(NULL AS VARCHAR) AS country_code, CAST(NULL AS VARCHAR) AS domain, CAST(NULL AS VARCHAR) AS device_category, sum(session_count) AS session_count
  FROM pf_week GROUP BY period_start HAVING sum(session_count) > 100
  UNION ALL
  SELECT 'week' AS period, 1 AS config_level, period_start, geo_continent, CAST(NULL AS VARCHAR) AS country_code, CAST(NULL AS VARCHAR) AS domain, CAST(NULL AS VARCHAR) AS device_category, sum(session_count) AS session_count
  FROM pf_week GROUP BY period_start, geo_continent HAVING sum(session_count) > 100
  UNION ALL
  SELECT 'week' AS period, 2 AS config_level, period_start, geo_continent, country_code, CAST(NULL AS VARCHAR) AS domain, CAST(NULL AS VARCHAR) AS device_category, sum(session_count) AS session_count
  FROM pf_week GROUP BY period_start, geo_continent, country_code HAVING sum(session_count) > 100
  UNION ALL
  SELECT 'week' AS period, 3 AS config_level, period_start, CAST(NULL AS VARCHAR) AS geo_continent, CAST(NULL AS VARCHAR) AS country_code, domain, CAST(NULL AS VARCHAR) AS device_category, sum(session_count) AS session_count
  FROM pf_week GROUP BY period_start, domain HAVING sum(session_count) > 100
  UNION ALL
  SELECT 'month' AS period, 0 AS config_level, period_start, CAST(NULL AS VARCHAR) AS geo_continent, CAST(NULL AS VARCHAR) AS country_code, CAST(NULL AS VARCHAR) AS domain, CAST(NULL AS VARCHAR) AS device_category, sum(session_count) AS session_count
  FROM pf_month GROUP BY period_start HAVING sum(session_count) > 100
  UNION ALL
  SELECT 'month' AS period, 1 AS config_level, period_start, geo_continent, CAST(NULL AS VARCHAR) AS country_code, CAST(NULL AS VARCHAR) AS domain, CAST(NULL AS VARCHAR) AS device_category, sum(session_count) AS session_count
  FROM pf_month GROUP BY period_start, geo_continent HAVING sum(session_count) > 100
  UNION ALL
  SELECT 'month' AS period, 2 AS config_level, period_start, geo_continent, country_code, CAST(NULL AS VARCHAR) AS domain, CAST(NULL AS VARCHAR) AS device_category, sum(session_count) AS session_count
  FROM pf_month GROUP BY period_start, geo_continent, country_code HAVING sum(session_count) > 100
  UNION ALL
  SELECT 'month' AS period, 3 AS config_level, period_start, geo_continent, country_code, CAST(NULL AS VARCHAR) AS domain, device_category, sum(session_count) AS session_count
  FROM pf_month GROUP BY period_start, geo_continent, country_code, device_category HAVING sum(session_count) > 100
  UNION ALL
  SELECT 'month' AS period, 4 AS config_level, period_start, CAST(NULL AS VARCHAR) AS geo_continent, CAST(NULL AS VARCHAR) AS country_code, domain, CAST(NULL AS VARCHAR) AS device_category, sum(session_count) AS session_count
  FROM pf_month GROUP BY period_start, domain HAVING sum(session_count) > 100
  UNION ALL
  SELECT 'month' AS period, 5 AS config_level, period_start, geo_continent, country_code, domain, CAST(NULL AS VARCHAR) AS device_category, sum(session_count) AS session_count
  FROM pf_month GROUP BY period_start, geo_continent, country_code, domain HAVING sum(session_count) > 100
  UNION ALL
  SELECT 'quarter' AS period, 0 AS config_level, period_start, CAST(NULL AS VARCHAR) AS geo_continent, CAST(NULL AS VARCHAR) AS country_code, CAST(NULL AS VARCHAR) AS domain, CAST(NULL AS VARCHAR) AS device_category, sum(session_count) AS session_count
  FROM pf_quarter GROUP BY period_start HAVING sum(session_count) > 100
  UNION ALL
  SELECT 'quarter' AS period, 1 AS config_level, period_start, geo_continent, CAST(NULL AS VARCHAR) AS country_code, CAST(NULL AS VARCHAR) AS domain, CAST(NULL AS VARCHAR) AS device_category, sum(session_count) AS session_count
  FROM pf_quarter GROUP BY period_start, geo_continent HAVING sum(session_count) > 100
  UNION ALL
  SELECT 'quarter' AS period, 2 AS config_level, period_start, geo_continent, country_code, CAST(NULL AS VARCHAR) AS domain, CAST(NULL AS VARCHAR) AS device_category, sum(session_count) AS session_count
  FROM pf_quarter GROUP BY period_start, geo_continent, country_code HAVING sum(session_count) > 100
  UNION ALL
  SELECT 'quarter' AS period, 3 AS config_level, period_start, geo_continent, country_code, CAST(NULL AS VARCHAR) AS domain, device_category, sum(session_count) AS session_count
  FROM pf_quarter GROUP BY period_start, geo_continent, country_code, device_category HAVING sum(session_count) > 100
  UNION ALL
  SELECT 'quarter' AS period, 4 AS config_level, period_start, CAST(NULL AS VARCHAR) AS geo_continent, CAST(NULL AS VARCHAR) AS country_code, domain, CAST(NULL AS VARCHAR) AS device_category, sum(session_count) AS session_count
  FROM pf_quarter GROUP BY period_start, domain HAVING sum(session_count) > 100
  UNION ALL
  SELECT 'quarter' AS period, 5 AS config_level, period_start, geo_continent, country_code, domain, CAST(NULL AS VARCHAR) AS device_category, sum(session_count) AS session_count
  FROM pf_quarter GROUP BY period_start, geo_continent, country_code, domain HAVING sum(session_count) > 100),
ptraffic AS (
  SELECT 'week' AS period, 0 AS config_level, period_start, CAST(NULL AS VARCHAR) AS geo_continent, CAST(NULL AS VARCHAR) AS country_code, CAST(NULL AS VARCHAR) AS domain, CAST(NULL AS VARCHAR) AS device_category, sum(session_count) AS session_count
  FROM pt_week GROUP BY period_start
  UNION ALL
  SELECT 'week' AS period, 1 AS config_level, period_start, geo_continent, CAST(NULL AS VARCHAR) AS country_code, CAST(NULL AS VARCHAR) AS domain, CAST(NULL AS VARCHAR) AS device_category, sum(session_count) AS session_count
  FROM pt_week GROUP BY period_start, geo_continent
  UNION ALL
  SELECT 'week' AS period, 2 AS config_level, period_start, geo_continent, country_code, CAST(NULL AS VARCHAR) AS domain, CAST(NULL AS VARCHAR) AS device_category, sum(session_count) AS session_count
  FROM pt_week GROUP BY period_start, geo_continent, country_code
  UNION ALL
  SELECT 'week' AS period, 3 AS config_level, period_start, CAST(NULL AS VARCHAR) AS geo_continent, CAST(NULL AS VARCHAR) AS country_code, domain, CAST(NULL AS VARCHAR) AS device_category, sum(session_count) AS session_count
  FROM pt_week GROUP BY period_start, domain
  UNION ALL
  SELECT 'month' AS period, 0 AS config_level, period_start, CAST(NULL AS VARCHAR) AS geo_continent, CAST(NULL AS VARCHAR) AS country_code, CAST(NULL AS VARCHAR) AS domain, CAST(NULL AS VARCHAR) AS device_category, sum(session_count) AS session_count
  FROM pt_month GROUP BY period_start
  UNION ALL
  SELECT 'month' AS period, 1 AS config_level, period_start, geo_continent, CAST(NULL AS VARCHAR) AS country_code, CAST(NULL AS VARCHAR) AS domain, CAST(NULL AS VARCHAR) AS device_category, sum(session_count) AS session_count
  FROM pt_month GROUP BY period_start, geo_continent
  UNION ALL
  SELECT 'month' AS period, 2 AS config_level, period_start, geo_continent, country_code, CAST(NULL AS VARCHAR) AS domain, CAST(NULL AS VARCHAR) AS device_category, sum(session_count) AS session_count
  FROM pt_month GROUP BY period_start, geo_continent, country_code
  UNION ALL
  SELECT 'month' AS period, 3 AS config_level, period_start, geo_continent, country_code, CAST(NULL AS VARCHAR) AS domain, device_category, sum(session_count) AS session_count
  FROM pt_month GROUP BY period_start, geo_continent, country_code, device_category
  UNION ALL
  SELECT 'month' AS period, 4 AS config_level, period_start, CAST(NULL AS VARCHAR) AS geo_continent, CAST(NULL AS VARCHAR) AS country_code, domain, CAST(NULL AS VARCHAR) AS device_category, sum(session_count) AS session_count
  FROM pt_month GROUP BY period_start, domain
  UNION ALL
  SELECT 'month' AS period, 5 AS config_level, period_start, geo_continent, country_code, domain, CAST(NULL AS VARCHAR) AS device_category, sum(session_count) AS session_count
  FROM pt_month GROUP BY period_start, geo_continent, country_code, domain
  UNION ALL
  SELECT 'quarter' AS period, 0 AS config_level, period_start, CAST(NULL AS VARCHAR) AS geo_continent, CAST(NULL AS VARCHAR) AS country_code, CAST(NULL AS VARCHAR) AS domain, CAST(NULL AS VARCHAR) AS device_category, sum(session_count) AS session_count
  FROM pt_quarter GROUP BY period_start
  UNION ALL
  SELECT 'quarter' AS period, 1 AS config_level, period_start, geo_continent, CAST(NULL AS VARCHAR) AS country_code, CAST(NULL AS VARCHAR) AS domain, CAST(NULL AS VARCHAR) AS device_category, sum(session_count) AS session_count
  FROM pt_quarter GROUP BY period_start, geo_continent
  UNION ALL
  SELECT 'quarter' AS period, 2 AS config_level, period_start, geo_continent, country_code, CAST(NULL AS VARCHAR) AS domain, CAST(NULL AS VARCHAR) AS device_category, sum(session_count) AS session_count
  FROM pt_quarter GROUP BY period_start, geo_continent, country_code
  UNION ALL
  SELECT 'quarter' AS period, 3 AS config_level, period_start, geo_continent, country_code, CAST(NULL AS VARCHAR) AS domain, device_category, sum(session_count) AS session_count
  FROM pt_quarter GROUP BY period_start, geo_continent, country_code, device_category
  UNION ALL
  SELECT 'quarter' AS period, 4 AS config_level, period_start, CAST(NULL AS VARCHAR) AS geo_continent, CAST(NULL AS VARCHAR) AS country_code, domain, CAST(NULL AS VARCHAR) AS device_category, sum(session_count) AS session_count
  FROM pt_quarter GROUP BY period_start, domain
  UNION ALL
  SELECT 'quarter' AS period, 5 AS config_level, period_start, geo_continent, country_code, domain, CAST(NULL AS VARCHAR) AS device_category, sum(session_count) AS session_count
  FROM pt_quarter GROUP BY period_start, geo_continent, country_code, domain),
prps AS (
  SELECT 'week' AS period, 0 AS config_level, period_start, CAST(NULL AS VARCHAR) AS geo_continent, CAST(NULL AS VARCHAR) AS country_code, CAST(NULL AS VARCHAR) AS domain, CAST(NULL AS VARCHAR) AS device_category, bidder, coalesce(sum(revenue) / nullif(CAST(sum(session_count) AS DOUBLE), 0), 0.0) AS rps
  FROM pf_week GROUP BY period_start, bidder
  UNION ALL
  SELECT 'week' AS period, 1 AS config_level, period_start, geo_continent, CAST(NULL AS VARCHAR) AS country_code, CAST(NULL AS VARCHAR) AS domain, CAST(NULL AS VARCHAR) AS device_category, bidder, coalesce(sum(revenue) / nullif(CAST(sum(session_count) AS DOUBLE), 0), 0.0) AS rps
  FROM pf_week GROUP BY period_start, bidder, geo_continent
  UNION ALL
  SELECT 'week' AS period, 2 AS config_level, period_start, geo_continent, country_code, CAST(NULL AS VARCHAR) AS domain, CAST(NULL AS VARCHAR) AS device_category, bidder, coalesce(sum(revenue) / nullif(CAST(sum(session_count) AS DOUBLE), 0), 0.0) AS rps
  FROM pf_week GROUP BY period_start, bidder, geo_continent, country_code
  UNION ALL
  SELECT 'week' AS period, 3 AS config_level, period_start, CAST(NULL AS VARCHAR) AS geo_continent, CAST(NULL AS VARCHAR) AS country_code, domain, CAST(NULL AS VARCHAR) AS device_category, bidder, coalesce(sum(revenue) / nullif(CAST(sum(session_count) AS DOUBLE), 0), 0.0) AS rps
  FROM pf_week GROUP BY period_start, bidder, domain
  UNION ALL
  SELECT 'month' AS period, 0 AS config_level, period_start, CAST(NULL AS VARCHAR) AS geo_continent, CAST(NULL AS VARCHAR) AS country_code, CAST(NULL AS VARCHAR) AS domain, CAST(NULL AS VARCHAR) AS device_category, bidder, coalesce(sum(revenue) / nullif(CAST(sum(session_count) AS DOUBLE), 0), 0.0) AS rps
  FROM pf_month GROUP BY period_start, bidder
  UNION ALL
  SELECT 'month' AS period, 1 AS config_level, period_start, geo_continent, CAST(NULL AS VARCHAR) AS country_code, CAST(NULL AS VARCHAR) AS domain, CAST(NULL AS VARCHAR) AS device_category, bidder, coalesce(sum(revenue) / nullif(CAST(sum(session_count) AS DOUBLE), 0), 0.0) AS rps
  FROM pf_month GROUP BY period_start, bidder, geo_continent
  UNION ALL
  SELECT 'month' AS period, 2 AS config_level, period_start, geo_continent, country_code, CAST(NULL AS VARCHAR) AS domain, CAST(NULL AS VARCHAR) AS device_category, bidder, coalesce(sum(revenue) / nullif(CAST(sum(session_count) AS DOUBLE), 0), 0.0) AS rps
  FROM pf_month GROUP BY period_start, bidder, geo_continent, country_code
  UNION ALL
  SELECT 'month' AS period, 3 AS config_level, period_start, geo_continent, country_code, CAST(NULL AS VARCHAR) AS domain, device_category, bidder, coalesce(sum(revenue) / nullif(CAST(sum(session_count) AS DOUBLE), 0), 0.0) AS rps
  FROM pf_month GROUP BY period_start, bidder, geo_continent, country_code, device_category
  UNION ALL
  SELECT 'month' AS period, 4 AS config_level, period_start, CAST(NULL AS VARCHAR) AS geo_continent, CAST(NULL AS VARCHAR) AS country_code, domain, CAST(NULL AS VARCHAR) AS device_category, bidder, coalesce(sum(revenue) / nullif(CAST(sum(session_count) AS DOUBLE), 0), 0.0) AS rps
  FROM pf_month GROUP BY period_start, bidder, domain
  UNION ALL
  SELECT 'month' AS period, 5 AS config_level, period_start, geo_continent, country_code, domain, CAST(NULL AS VARCHAR) AS device_category, bidder, coalesce(sum(revenue) / nullif(CAST(sum(session_count) AS DOUBLE), 0), 0.0) AS rps
  FROM pf_month GROUP BY period_start, bidder, geo_continent, country_code, domain
  UNION ALL
  SELECT 'quarter' AS period, 0 AS config_level, period_start, CAST(NULL AS VARCHAR) AS geo_continent, CAST(NULL AS VARCHAR) AS country_code, CAST(NULL AS VARCHAR) AS domain, CAST(NULL AS VARCHAR) AS device_category, bidder, coalesce(sum(revenue) / nullif(CAST(sum(session_count) AS DOUBLE), 0), 0.0) AS rps
  FROM pf_quarter GROUP BY period_start, bidder
  UNION ALL
  SELECT 'quarter' AS period, 1 AS config_level, period_start, geo_continent, CAST(NULL AS VARCHAR) AS country_code, CAST(NULL AS VARCHAR) AS domain, CAST(NULL AS VARCHAR) AS device_category, bidder, coalesce(sum(revenue) / nullif(CAST(sum(session_count) AS DOUBLE), 0), 0.0) AS rps
  FROM pf_quarter GROUP BY period_start, bidder, geo_continent
  UNION ALL
  SELECT 'quarter' AS period, 2 AS config_level, period_start, geo_continent, country_code, CAST(NULL AS VARCHAR) AS domain, CAST(NULL AS VARCHAR) AS device_category, bidder, coalesce(sum(revenue) / nullif(CAST(sum(session_count) AS DOUBLE), 0), 0.0) AS rps
  FROM pf_quarter GROUP BY period_start, bidder, geo_continent, country_code
  UNION ALL
  SELECT 'quarter' AS period, 3 AS config_level, period_start, geo_continent, country_code, CAST(NULL AS VARCHAR) AS domain, device_category, bidder, coalesce(sum(revenue) / nullif(CAST(sum(session_count) AS DOUBLE), 0), 0.0) AS rps
  FROM pf_quarter GROUP BY period_start, bidder, geo_continent, country_code, device_category
  UNION ALL
  SELECT 'quarter' AS period, 4 AS config_level, period_start, CAST(NULL AS VARCHAR) AS geo_continent, CAST(NULL AS VARCHAR) AS country_code, domain, CAST(NULL AS VARCHAR) AS device_category, bidder, coalesce(sum(revenue) / nullif(CAST(sum(session_count) AS DOUBLE), 0), 0.0) AS rps
  FROM pf_quarter GROUP BY period_start, bidder, domain
  UNION ALL
  SELECT 'quarter' AS period, 5 AS config_level, period_start, geo_continent, country_code, domain, CAST(NULL AS VARCHAR) AS device_category, bidder, coalesce(sum(revenue) / nullif(CAST(sum(session_count) AS DOUBLE), 0), 0.0) AS rps
  FROM pf_quarter GROUP BY period_start, bidder, geo_continent, country_code, domain),
top AS (
  SELECT * FROM (
    SELECT t.*, CAST(row_number() OVER (PARTITION BY t.period, t.config_level, t.period_start
      ORDER BY t.session_count DESC, t.geo_continent, t.country_code, t.domain, t.device_category) AS INTEGER) AS cohort_rank
    FROM ptraffic t
    WHERE EXISTS (SELECT 1 FROM supported s WHERE s.period = t.period AND s.config_level = t.config_level AND s.period_start = t.period_start AND s.geo_continent IS NOT DISTINCT FROM t.geo_continent AND s.country_code IS NOT DISTINCT FROM t.country_code AND s.domain IS NOT DISTINCT FROM t.domain AND s.device_category IS NOT DISTINCT FROM t.device_category) AND ((t.period = 'week' AND t.config_level = 0) OR (t.period = 'week' AND t.config_level = 1 AND t.geo_continent IS NOT NULL) OR (t.period = 'week' AND t.config_level = 2 AND t.geo_continent IS NOT NULL AND t.country_code IS NOT NULL) OR (t.period = 'week' AND t.config_level = 3 AND t.domain IS NOT NULL) OR (t.period <> 'week' AND t.config_level = 0) OR (t.period <> 'week' AND t.config_level = 1 AND t.geo_continent IS NOT NULL) OR (t.period <> 'week' AND t.config_level = 2 AND t.geo_continent IS NOT NULL AND t.country_code IS NOT NULL) OR (t.period <> 'week' AND t.config_level = 3 AND t.geo_continent IS NOT NULL AND t.country_code IS NOT NULL AND t.device_category IS NOT NULL) OR (t.period <> 'week' AND t.config_level = 4 AND t.domain IS NOT NULL) OR (t.period <> 'week' AND t.config_level = 5 AND t.geo_continent IS NOT NULL AND t.country_code IS NOT NULL AND t.domain IS NOT NULL)))
  WHERE cohort_rank <= CASE WHEN period = 'week' AND config_level = 0 THEN 10 WHEN period = 'week' AND config_level = 1 THEN 10 WHEN period = 'week' AND config_level = 2 THEN 5 WHEN period = 'week' AND config_level = 3 THEN 10 WHEN period = 'month' AND config_level = 0 THEN 10 WHEN period = 'month' AND config_level = 1 THEN 10 WHEN period = 'month' AND config_level = 2 THEN 30 WHEN period = 'month' AND config_level = 3 THEN 30 WHEN period = 'month' AND config_level = 4 THEN 100 WHEN period = 'month' AND config_level = 5 THEN 100 WHEN period = 'quarter' AND config_level = 0 THEN 10 WHEN period = 'quarter' AND config_level = 1 THEN 10 WHEN period = 'quarter' AND config_level = 2 THEN 50 WHEN period = 'quarter' AND config_level = 3 THEN 50 WHEN period = 'quarter' AND config_level = 4 THEN 200 WHEN period = 'quarter' AND config_level = 5 THEN 200 END),
pconfigs AS (
  SELECT period, config_level, period_start, geo_continent, country_code, domain, device_category,
    list(bidder ORDER BY brank) AS bidders
  FROM (
    SELECT r.*, row_number() OVER (PARTITION BY r.period, r.config_level, r.period_start, r.geo_continent,
      r.country_code, r.domain, r.device_category ORDER BY r.rps DESC, r.bidder) AS brank
    FROM prps r WHERE EXISTS (SELECT 1 FROM top t WHERE r.period = t.period AND r.config_level = t.config_level AND r.period_start = t.period_start AND r.geo_continent IS NOT DISTINCT FROM t.geo_continent AND r.country_code IS NOT DISTINCT FROM t.country_code AND r.domain IS NOT DISTINCT FROM t.domain AND r.device_category IS NOT DISTINCT FROM t.device_category))
  WHERE brank <= 3
  GROUP BY period, config_level, period_start, geo_continent, country_code, domain, device_category),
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
  GROUP BY date, geo_continent, country_code, domain, device_category, rtt_category),
series AS (
  SELECT 'daily_1_1_50_5' AS strategy, date, sum(revenue) AS revenue FROM daily_revenue GROUP BY date
  UNION ALL SELECT 'consolidated_1_1_50_5', date, sum(revenue) FROM cons_revenue GROUP BY date
  UNION ALL SELECT 'coarse_daily_1_1_50_5', date, sum(revenue) FROM coarse_revenue GROUP BY date
  UNION ALL SELECT 'week', date, sum(revenue) FROM week_revenue GROUP BY date
  UNION ALL SELECT 'month', date, sum(revenue) FROM month_revenue GROUP BY date
  UNION ALL SELECT 'quarter', date, sum(revenue) FROM quarter_revenue GROUP BY date),
strategy_names AS (SELECT * FROM (VALUES ('daily_1_1_50_5'), ('consolidated_1_1_50_5'), ('coarse_daily_1_1_50_5'), ('week'), ('month'), ('quarter')) v(strategy)),
revenue_table AS (
  SELECT d.date, n.strategy, s.revenue
  FROM (SELECT DISTINCT date FROM series) d CROSS JOIN strategy_names n
  LEFT JOIN series s ON s.date = d.date AND s.strategy = n.strategy),
complete AS (SELECT date FROM revenue_table GROUP BY date HAVING count(revenue) = count(*)),
totals AS (
  SELECT n.strategy, coalesce(sum(t.revenue), 0.0) AS total
  FROM strategy_names n LEFT JOIN (SELECT * FROM revenue_table WHERE date IN (SELECT date FROM complete)) t
    ON t.strategy = n.strategy
  GROUP BY n.strategy)
