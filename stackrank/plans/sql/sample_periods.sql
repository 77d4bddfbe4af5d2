-- include: sample_chain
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
  GROUP BY period, config_level, period_start, geo_continent, country_code, domain, device_category)
