-- include: sample_scoring
,
cs AS (
  SELECT config_level, date, geo_continent, country_code, domain, device_category, rtt_category,
    array_to_string(list_sort(list(bidder)), ',') AS bidders
  FROM stats WHERE rn <= 3
  GROUP BY config_level, date, geo_continent, country_code, domain, device_category, rtt_category),
c0 AS (SELECT * FROM cs WHERE config_level = 0),
c1 AS (SELECT * FROM cs WHERE config_level = 1),
c2 AS (SELECT * FROM cs WHERE config_level = 2),
c5 AS (SELECT * FROM cs WHERE config_level = 5),
spread AS (
  SELECT c1.date, k.geo_continent, k.geo_country AS country_code, c1.bidders
  FROM c1 JOIN continents k ON k.geo_continent = c1.geo_continent
  WHERE NOT EXISTS (SELECT 1 FROM c2 WHERE c2.date = c1.date AND c2.country_code = k.geo_country)),
c12 AS (SELECT date, country_code, bidders FROM c2 UNION ALL SELECT date, country_code, bidders FROM spread),
k3 AS (
  SELECT x.* FROM cs x LEFT JOIN c12 a ON a.date = x.date AND a.country_code = x.country_code
  LEFT JOIN c0 b ON b.date = x.date
  WHERE x.config_level = 3 AND coalesce(a.bidders, b.bidders) IS NOT NULL AND x.bidders <> coalesce(a.bidders, b.bidders)),
k4 AS (
  SELECT x.* FROM cs x
  LEFT JOIN k3 p ON p.date = x.date AND p.country_code = x.country_code AND p.device_category = x.device_category
  LEFT JOIN c12 a ON a.date = x.date AND a.country_code = x.country_code
  LEFT JOIN c0 b ON b.date = x.date
  WHERE x.config_level = 4 AND coalesce(p.bidders, a.bidders, b.bidders) IS NOT NULL
    AND x.bidders <> coalesce(p.bidders, a.bidders, b.bidders)),
k6 AS (
  SELECT x.* FROM cs x JOIN c5 p ON p.date = x.date AND p.country_code = x.country_code AND p.domain = x.domain
  WHERE x.config_level = 6 AND x.bidders <> p.bidders),
k7 AS (
  SELECT x.* FROM cs x
  LEFT JOIN k6 q ON q.date = x.date AND q.country_code = x.country_code AND q.domain = x.domain
    AND q.device_category = x.device_category
  LEFT JOIN c5 p ON p.date = x.date AND p.country_code = x.country_code AND p.domain = x.domain
  WHERE x.config_level = 7 AND coalesce(q.bidders, p.bidders) IS NOT NULL AND x.bidders <> coalesce(q.bidders, p.bidders)),
consolidated AS (
  SELECT date, 'default' AS country_code, 'default' AS domain, 'default' AS device_category, 'default' AS rtt_category,
    0 AS config_level, string_split(bidders, ',') AS bidders FROM c0
  UNION ALL SELECT date, country_code, 'default', 'default', 'default', 1, string_split(bidders, ',') FROM spread
  UNION ALL SELECT date, country_code, 'default', 'default', 'default', 2, string_split(bidders, ',') FROM c2
  UNION ALL SELECT date, country_code, 'default', device_category, 'default', 3, string_split(bidders, ',') FROM k3
  UNION ALL SELECT date, country_code, 'default', device_category, rtt_category, 4, string_split(bidders, ',') FROM k4
  UNION ALL SELECT date, country_code, domain, 'default', 'default', 5, string_split(bidders, ',') FROM c5
  UNION ALL SELECT date, country_code, domain, device_category, 'default', 6, string_split(bidders, ',') FROM k6
  UNION ALL SELECT date, country_code, domain, device_category, rtt_category, 7, string_split(bidders, ',') FROM k7),
e1 AS (SELECT x.* FROM c1 x JOIN c0 b ON b.date = x.date WHERE x.bidders <> b.bidders),
e2 AS (
  SELECT x.* FROM c2 x LEFT JOIN e1 p ON p.date = x.date AND p.geo_continent = x.geo_continent
  LEFT JOIN c0 b ON b.date = x.date
  WHERE coalesce(p.bidders, b.bidders) IS NOT NULL AND x.bidders <> coalesce(p.bidders, b.bidders)),
e3 AS (
  SELECT x.* FROM cs x
  LEFT JOIN e2 q ON q.date = x.date AND q.geo_continent = x.geo_continent AND q.country_code = x.country_code
  LEFT JOIN e1 p ON p.date = x.date AND p.geo_continent = x.geo_continent
  LEFT JOIN c0 b ON b.date = x.date
  WHERE x.config_level = 3 AND coalesce(q.bidders, p.bidders, b.bidders) IS NOT NULL
    AND x.bidders <> coalesce(q.bidders, p.bidders, b.bidders)),
e4 AS (
  SELECT x.* FROM cs x
  LEFT JOIN e3 r ON r.date = x.date AND r.geo_continent = x.geo_continent AND r.country_code = x.country_code
    AND r.device_category = x.device_category
  LEFT JOIN e2 q ON q.date = x.date AND q.geo_continent = x.geo_continent AND q.country_code = x.country_code
  LEFT JOIN e1 p ON p.date = x.date AND p.geo_continent = x.geo_continent
  LEFT JOIN c0 b ON b.date = x.date
  WHERE x.config_level = 4 AND coalesce(r.bidders, q.bidders, p.bidders, b.bidders) IS NOT NULL
    AND x.bidders <> coalesce(r.bidders, q.bidders, p.bidders, b.bidders)),
ccons AS (
  SELECT date, 'default' AS geo_continent, 'default' AS country_code, 'default' AS domain,
    'default' AS device_category, 'default' AS rtt_category, 0 AS config_level, string_split(bidders, ',') AS bidders
  FROM c0
  UNION ALL SELECT date, geo_continent, 'default', 'default', 'default', 'default', 1, string_split(bidders, ',') FROM e1
  UNION ALL SELECT date, geo_continent, country_code, 'default', 'default', 'default', 2, string_split(bidders, ',') FROM e2
  UNION ALL SELECT date, geo_continent, country_code, 'default', device_category, 'default', 3, string_split(bidders, ',') FROM e3
  UNION ALL SELECT date, geo_continent, country_code, 'default', device_category, rtt_category, 4, string_split(bidders, ',') FROM e4
  UNION ALL SELECT date, geo_continent, country_code, domain, 'default', 'default', 5, string_split(bidders, ',') FROM c5
  UNION ALL SELECT date, geo_continent, country_code, domain, device_category, 'default', 6, string_split(bidders, ',') FROM k6
  UNION ALL SELECT date, geo_continent, country_code, domain, device_category, rtt_category, 7, string_split(bidders, ',') FROM k7),
cons_assign_cand AS (
  SELECT t.date, t.country_code, t.domain, t.device_category, t.rtt_category, c.config_level, c.bidders
  FROM mtraffic t JOIN consolidated c ON c.date = t.date - 1 AND ((c.config_level IN (7) AND c.country_code = t.country_code AND c.domain = t.domain AND c.device_category = t.device_category AND c.rtt_category = t.rtt_category)
       OR (c.config_level IN (6) AND c.country_code = t.country_code AND c.domain = t.domain AND c.device_category = t.device_category)
       OR (c.config_level IN (5) AND c.country_code = t.country_code AND c.domain = t.domain)
       OR (c.config_level IN (4) AND c.country_code = t.country_code AND c.device_category = t.device_category AND c.rtt_category = t.rtt_category)
       OR (c.config_level IN (3) AND c.country_code = t.country_code AND c.device_category = t.device_category)
       OR (c.config_level IN (1, 2) AND c.country_code = t.country_code)
       OR (c.config_level IN (0)))),
cons_assign_best AS (
  SELECT date, country_code, domain, device_category, rtt_category, max(config_level) AS lvl
  FROM cons_assign_cand GROUP BY date, country_code, domain, device_category, rtt_category),
cons_assign AS (
  SELECT t.date, t.date - 1 AS date_config, t.geo_country, t.geo_continent, t.country_code, t.domain,
    t.device_category, t.rtt_category, t.session_count, CAST(b.lvl AS INTEGER) AS config_level, c.bidders
  FROM mtraffic t
  LEFT JOIN cons_assign_best b ON b.date = t.date AND b.country_code IS NOT DISTINCT FROM t.country_code AND b.domain IS NOT DISTINCT FROM t.domain AND b.device_category IS NOT DISTINCT FROM t.device_category AND b.rtt_category IS NOT DISTINCT FROM t.rtt_category
  LEFT JOIN cons_assign_cand c ON c.date = t.date AND c.country_code IS NOT DISTINCT FROM t.country_code AND c.domain IS NOT DISTINCT FROM t.domain AND c.device_category IS NOT DISTINCT FROM t.device_category AND c.rtt_category IS NOT DISTINCT FROM t.rtt_category AND c.config_level = b.lvl),
ccons_assign_cand AS (
  SELECT t.date, t.country_code, t.domain, t.device_category, t.rtt_category, c.config_level, c.bidders
  FROM mtraffic t JOIN ccons c ON c.date = t.date - 1 AND ((c.config_level IN (0))
       OR (c.config_level IN (1) AND c.geo_continent = t.geo_continent)
       OR (c.config_level IN (2) AND c.geo_continent = t.geo_continent AND c.country_code = t.country_code)
       OR (c.config_level IN (3) AND c.geo_continent = t.geo_continent AND c.country_code = t.country_code AND c.device_category = t.device_category)
       OR (c.config_level IN (4) AND c.geo_continent = t.geo_continent AND c.country_code = t.country_code AND c.device_category = t.device_category AND c.rtt_category = t.rtt_category)
       OR (c.config_level IN (5) AND c.geo_continent = t.geo_continent AND c.country_code = t.country_code AND c.domain = t.domain)
       OR (c.config_level IN (6) AND c.geo_continent = t.geo_continent AND c.country_code = t.country_code AND c.domain = t.domain AND c.device_category = t.device_category)
       OR (c.config_level IN (7) AND c.geo_continent = t.geo_continent AND c.country_code = t.country_code AND c.domain = t.domain AND c.device_category = t.device_category AND c.rtt_category = t.rtt_category))),
ccons_assign_best AS (
  SELECT date, country_code, domain, device_category, rtt_category, max(config_level) AS lvl
  FROM ccons_assign_cand GROUP BY date, country_code, domain, device_category, rtt_category),
ccons_assign AS (
  SELECT t.date, t.date - 1 AS date_config, t.geo_country, t.geo_continent, t.country_code, t.domain,
    t.device_category, t.rtt_category, t.session_count, CAST(b.lvl AS INTEGER) AS config_level, c.bidders
  FROM mtraffic t
  LEFT JOIN ccons_assign_best b ON b.date = t.date AND b.country_code IS NOT DISTINCT FROM t.country_code AND b.domain IS NOT DISTINCT FROM t.domain AND b.device_category IS NOT DISTINCT FROM t.device_category AND b.rtt_category IS NOT DISTINCT FROM t.rtt_category
  LEFT JOIN ccons_assign_cand c ON c.date = t.date AND c.country_code IS NOT DISTINCT FROM t.country_code AND c.domain IS NOT DISTINCT FROM t.domain AND c.device_category IS NOT DISTINCT FROM t.device_category AND c.rtt_category IS NOT DISTINCT FROM t.rtt_category AND c.config_level = b.lvl),
cons_revenue_pcand AS (
  SELECT a.*, p.config_level AS plevel, p.bidder_rps
  FROM cons_assign a JOIN profiles p ON p.date = a.date AND ((p.config_level IN (0))
       OR (p.config_level IN (1) AND p.geo_continent = a.geo_continent)
       OR (p.config_level IN (2) AND p.geo_continent = a.geo_continent AND p.country_code = a.country_code)
       OR (p.config_level IN (3) AND p.geo_continent = a.geo_continent AND p.country_code = a.country_code AND p.device_category = a.device_category)
       OR (p.config_level IN (4) AND p.geo_continent = a.geo_continent AND p.country_code = a.country_code AND p.device_category = a.device_category AND p.rtt_category = a.rtt_category)
       OR (p.config_level IN (5) AND p.geo_continent = a.geo_continent AND p.country_code = a.country_code AND p.domain = a.domain)
       OR (p.config_level IN (6) AND p.geo_continent = a.geo_continent AND p.country_code = a.country_code AND p.domain = a.domain AND p.device_category = a.device_category)
       OR (p.config_level IN (7) AND p.geo_continent = a.geo_continent AND p.country_code = a.country_code AND p.domain = a.domain AND p.device_category = a.device_category AND p.rtt_category = a.rtt_category))),
cons_revenue_pbest AS (
  SELECT date, country_code, domain, device_category, rtt_category, max(plevel) AS plevel
  FROM cons_revenue_pcand GROUP BY date, country_code, domain, device_category, rtt_category),
cons_revenue_parts AS (
  SELECT c.date, c.geo_continent, c.country_code, c.domain, c.device_category, c.rtt_category, c.session_count,
    c.bidders, unnest(c.bidder_rps) AS e
  FROM cons_revenue_pcand c JOIN cons_revenue_pbest b ON b.date = c.date AND b.country_code IS NOT DISTINCT FROM c.country_code AND b.domain IS NOT DISTINCT FROM c.domain AND b.device_category IS NOT DISTINCT FROM c.device_category AND b.rtt_category IS NOT DISTINCT FROM c.rtt_category AND b.plevel = c.plevel),
cons_revenue AS (
  SELECT date, geo_continent, country_code, domain, device_category, rtt_category,
    sum(e.rps) AS rps_sum, count(*) AS bidder_count, avg(e.rn) AS rn_avg,
    sum(e.rps * session_count) / 1000 AS revenue,
    min(session_count) AS session_count_min, max(session_count) AS session_count_max
  FROM cons_revenue_parts WHERE list_contains(bidders, e.bidder)
  GROUP BY date, geo_continent, country_code, domain, device_category, rtt_category)
