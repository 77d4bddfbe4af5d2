-- include: sample_chain
-- Stats, config strings and consolidations for threshold pairs (10, 1), (50, 5) and N = 1, 7.
,
sm_10_1_n1 AS (
  SELECT config_level, date, bidder, geo_continent, country_code, domain, device_category, rtt_category,
    sum(session_count) OVER w AS session_count, sum(revenue) OVER w AS revenue, sum(revenue_sq) OVER w AS revenue_sq
  FROM moments
  WINDOW w AS (PARTITION BY config_level, bidder, geo_continent, country_code, domain, device_category, rtt_category ORDER BY date ROWS BETWEEN 0 PRECEDING AND CURRENT ROW)),
kept_10_1_n1 AS (
  SELECT m.*, sum(session_count) OVER (PARTITION BY config_level, date, geo_continent, country_code, domain, device_category, rtt_category) AS all_bidder_session_count
  FROM sm_10_1_n1 m WHERE session_count > 1 AND date >= (SELECT min(date) FROM facts) + 0),
st0_10_1_n1 AS (SELECT *, revenue / session_count AS m, revenue_sq / session_count AS q FROM kept_10_1_n1 WHERE all_bidder_session_count > 10),
stats_10_1_n1 AS (
  SELECT config_level, date, bidder, geo_continent, country_code, domain, device_category, rtt_category, session_count, 1000 * m AS rps,
    CASE WHEN q < m * m THEN 0.0 ELSE 1000 * sqrt((q - m * m) / session_count) END AS rps_std,
    CAST(row_number() OVER (PARTITION BY config_level, date, geo_continent, country_code, domain, device_category, rtt_category ORDER BY 1000 * m DESC, bidder ASC) AS INTEGER) AS rn
  FROM st0_10_1_n1),
cs_10_1_n1_k10 AS (
  SELECT config_level, date, geo_continent, country_code, domain, device_category, rtt_category, array_to_string(list_sort(list(bidder)), ',') AS bidders
  FROM stats_10_1_n1 WHERE rn <= 10 GROUP BY config_level, date, geo_continent, country_code, domain, device_category, rtt_category),
c0_10_1_n1_k10 AS (SELECT * FROM cs_10_1_n1_k10 WHERE config_level = 0),
c1_10_1_n1_k10 AS (SELECT * FROM cs_10_1_n1_k10 WHERE config_level = 1),
c2_10_1_n1_k10 AS (SELECT * FROM cs_10_1_n1_k10 WHERE config_level = 2),
c5_10_1_n1_k10 AS (SELECT * FROM cs_10_1_n1_k10 WHERE config_level = 5),
spread_10_1_n1_k10 AS (
  SELECT c1.date, k.geo_country AS country_code, c1.bidders
  FROM c1_10_1_n1_k10 c1 JOIN continents k ON k.geo_continent = c1.geo_continent
  WHERE NOT EXISTS (SELECT 1 FROM c2_10_1_n1_k10 c2 WHERE c2.date = c1.date AND c2.country_code = k.geo_country)),
c12_10_1_n1_k10 AS (SELECT date, country_code, bidders FROM c2_10_1_n1_k10 UNION ALL SELECT date, country_code, bidders FROM spread_10_1_n1_k10),
k3_10_1_n1_k10 AS (
  SELECT x.* FROM cs_10_1_n1_k10 x LEFT JOIN c12_10_1_n1_k10 a ON a.date = x.date AND a.country_code = x.country_code
  LEFT JOIN c0_10_1_n1_k10 b ON b.date = x.date
  WHERE x.config_level = 3 AND coalesce(a.bidders, b.bidders) IS NOT NULL AND x.bidders <> coalesce(a.bidders, b.bidders)),
k4_10_1_n1_k10 AS (
  SELECT x.* FROM cs_10_1_n1_k10 x
  LEFT JOIN k3_10_1_n1_k10 p ON p.date = x.date AND p.country_code = x.country_code AND p.device_category = x.device_category
  LEFT JOIN c12_10_1_n1_k10 a ON a.date = x.date AND a.country_code = x.country_code
  LEFT JOIN c0_10_1_n1_k10 b ON b.date = x.date
  WHERE x.config_level = 4 AND coalesce(p.bidders, a.bidders, b.bidders) IS NOT NULL
    AND x.bidders <> coalesce(p.bidders, a.bidders, b.bidders)),
k6_10_1_n1_k10 AS (
  SELECT x.* FROM cs_10_1_n1_k10 x JOIN c5_10_1_n1_k10 p ON p.date = x.date AND p.country_code = x.country_code AND p.domain = x.domain
  WHERE x.config_level = 6 AND x.bidders <> p.bidders),
k7_10_1_n1_k10 AS (
  SELECT x.* FROM cs_10_1_n1_k10 x
  LEFT JOIN k6_10_1_n1_k10 q ON q.date = x.date AND q.country_code = x.country_code AND q.domain = x.domain
    AND q.device_category = x.device_category
  LEFT JOIN c5_10_1_n1_k10 p ON p.date = x.date AND p.country_code = x.country_code AND p.domain = x.domain
  WHERE x.config_level = 7 AND coalesce(q.bidders, p.bidders) IS NOT NULL AND x.bidders <> coalesce(q.bidders, p.bidders)),
cons_10_1_n1_k10 AS (
  SELECT date, 'default' AS country_code, 'default' AS domain, 'default' AS device_category, 'default' AS rtt_category,
    0 AS config_level, string_split(bidders, ',') AS bidders FROM c0_10_1_n1_k10
  UNION ALL SELECT date, country_code, 'default', 'default', 'default', 1, string_split(bidders, ',') FROM spread_10_1_n1_k10
  UNION ALL SELECT date, country_code, 'default', 'default', 'default', 2, string_split(bidders, ',') FROM c2_10_1_n1_k10
  UNION ALL SELECT date, country_code, 'default', device_category, 'default', 3, string_split(bidders, ',') FROM k3_10_1_n1_k10
  UNION ALL SELECT date, country_code, 'default', device_category, rtt_category, 4, string_split(bidders, ',') FROM k4_10_1_n1_k10
  UNION ALL SELECT date, country_code, domain, 'default', 'default', 5, string_split(bidders, ',') FROM c5_10_1_n1_k10
  UNION ALL SELECT date, country_code, domain, device_category, 'default', 6, string_split(bidders, ',') FROM k6_10_1_n1_k10
  UNION ALL SELECT date, country_code, domain, device_category, rtt_category, 7, string_split(bidders, ',') FROM k7_10_1_n1_k10),
sm_10_1_n7 AS (
  SELECT config_level, date, bidder, geo_continent, country_code, domain, device_category, rtt_category,
    sum(session_count) OVER w AS session_count, sum(revenue) OVER w AS revenue, sum(revenue_sq) OVER w AS revenue_sq
  FROM moments
  WINDOW w AS (PARTITION BY config_level, bidder, geo_continent, country_code, domain, device_category, rtt_category ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)),
kept_10_1_n7 AS (
  SELECT m.*, sum(session_count) OVER (PARTITION BY config_level, date, geo_continent, country_code, domain, device_category, rtt_category) AS all_bidder_session_count
  FROM sm_10_1_n7 m WHERE session_count > 1 AND date >= (SELECT min(date) FROM facts) + 6),
st0_10_1_n7 AS (SELECT *, revenue / session_count AS m, revenue_sq / session_count AS q FROM kept_10_1_n7 WHERE all_bidder_session_count > 10),
stats_10_1_n7 AS (
  SELECT config_level, date, bidder, geo_continent, country_code, domain, device_category, rtt_category, session_count, 1000 * m AS rps,
    CASE WHEN q < m * m THEN 0.0 ELSE 1000 * sqrt((q - m * m) / session_count) END AS rps_std,
    CAST(row_number() OVER (PARTITION BY config_level, date, geo_continent, country_code, domain, device_category, rtt_category ORDER BY 1000 * m DESC, bidder ASC) AS INTEGER) AS rn
  FROM st0_10_1_n7),
cs_10_1_n7_k10 AS (
  SELECT config_level, date, geo_continent, country_code, domain, device_category, rtt_category, array_to_string(list_sort(list(bidder)), ',') AS bidders
  FROM stats_10_1_n7 WHERE rn <= 10 GROUP BY config_level, date, geo_continent, country_code, domain, device_category, rtt_category),
c0_10_1_n7_k10 AS (SELECT * FROM cs_10_1_n7_k10 WHERE config_level = 0),
c1_10_1_n7_k10 AS (SELECT * FROM cs_10_1_n7_k10 WHERE config_level = 1),
c2_10_1_n7_k10 AS (SELECT * FROM cs_10_1_n7_k10 WHERE config_level = 2),
c5_10_1_n7_k10 AS (SELECT * FROM cs_10_1_n7_k10 WHERE config_level = 5),
spread_10_1_n7_k10 AS (
  SELECT c1.date, k.geo_country AS country_code, c1.bidders
  FROM c1_10_1_n7_k10 c1 JOIN continents k ON k.geo_continent = c1.geo_continent
  WHERE NOT EXISTS (SELECT 1 FROM c2_10_1_n7_k10 c2 WHERE c2.date = c1.date AND c2.country_code = k.geo_country)),
c12_10_1_n7_k10 AS (SELECT date, country_code, bidders FROM c2_10_1_n7_k10 UNION ALL SELECT date, country_code, bidders FROM spread_10_1_n7_k10),
k3_10_1_n7_k10 AS (
  SELECT x.* FROM cs_10_1_n7_k10 x LEFT JOIN c12_10_1_n7_k10 a ON a.date = x.date AND a.country_code = x.country_code
  LEFT JOIN c0_10_1_n7_k10 b ON b.date = x.date
  WHERE x.config_level = 3 AND coalesce(a.bidders, b.bidders) IS NOT NULL AND x.bidders <> coalesce(a.bidders, b.bidders)),
k4_10_1_n7_k10 AS (
  SELECT x.* FROM cs_10_1_n7_k10 x
  LEFT JOIN k3_10_1_n7_k10 p ON p.date = x.date AND p.country_code = x.country_code AND p.device_category = x.device_category
  LEFT JOIN c12_10_1_n7_k10 a ON a.date = x.date AND a.country_code = x.country_code
  LEFT JOIN c0_10_1_n7_k10 b ON b.date = x.date
  WHERE x.config_level = 4 AND coalesce(p.bidders, a.bidders, b.bidders) IS NOT NULL
    AND x.bidders <> coalesce(p.bidders, a.bidders, b.bidders)),
k6_10_1_n7_k10 AS (
  SELECT x.* FROM cs_10_1_n7_k10 x JOIN c5_10_1_n7_k10 p ON p.date = x.date AND p.country_code = x.country_code AND p.domain = x.domain
  WHERE x.config_level = 6 AND x.bidders <> p.bidders),
k7_10_1_n7_k10 AS (
  SELECT x.* FROM cs_10_1_n7_k10 x
  LEFT JOIN k6_10_1_n7_k10 q ON q.date = x.date AND q.country_code = x.country_code AND q.domain = x.domain
    AND q.device_category = x.device_category
  LEFT JOIN c5_10_1_n7_k10 p ON p.date = x.date AND p.country_code = x.country_code AND p.domain = x.domain
  WHERE x.config_level = 7 AND coalesce(q.bidders, p.bidders) IS NOT NULL AND x.bidders <> coalesce(q.bidders, p.bidders)),
cons_10_1_n7_k10 AS (
  SELECT date, 'default' AS country_code, 'default' AS domain, 'default' AS device_category, 'default' AS rtt_category,
    0 AS config_level, string_split(bidders, ',') AS bidders FROM c0_10_1_n7_k10
  UNION ALL SELECT date, country_code, 'default', 'default', 'default', 1, string_split(bidders, ',') FROM spread_10_1_n7_k10
  UNION ALL SELECT date, country_code, 'default', 'default', 'default', 2, string_split(bidders, ',') FROM c2_10_1_n7_k10
  UNION ALL SELECT date, country_code, 'default', device_category, 'default', 3, string_split(bidders, ',') FROM k3_10_1_n7_k10
  UNION ALL SELECT date, country_code, 'default', device_category, rtt_category, 4, string_split(bidders, ',') FROM k4_10_1_n7_k10
  UNION ALL SELECT date, country_code, domain, 'default', 'default', 5, string_split(bidders, ',') FROM c5_10_1_n7_k10
  UNION ALL SELECT date, country_code, domain, device_category, 'default', 6, string_split(bidders, ',') FROM k6_10_1_n7_k10
  UNION ALL SELECT date, country_code, domain, device_category, rtt_category, 7, string_split(bidders, ',') FROM k7_10_1_n7_k10),
sm_50_5_n1 AS (
  SELECT config_level, date, bidder, geo_continent, country_code, domain, device_category, rtt_category,
    sum(session_count) OVER w AS session_count, sum(revenue) OVER w AS revenue, sum(revenue_sq) OVER w AS revenue_sq
  FROM moments
  WINDOW w AS (PARTITION BY config_level, bidder, geo_continent, country_code, domain, device_category, rtt_category ORDER BY date ROWS BETWEEN 0 PRECEDING AND CURRENT ROW)),
kept_50_5_n1 AS (
  SELECT m.*, sum(session_count) OVER (PARTITION BY config_level, date, geo_continent, country_code, domain, device_category, rtt_category) AS all_bidder_session_count
  FROM sm_50_5_n1 m WHERE session_count > 5 AND date >= (SELECT min(date) FROM facts) + 0),
st0_50_5_n1 AS (SELECT *, revenue / session_count AS m, revenue_sq / session_count AS q FROM kept_50_5_n1 WHERE all_bidder_session_count > 50),
stats_50_5_n1 AS (
  SELECT config_level, date, bidder, geo_continent, country_code, domain, device_category, rtt_category, session_count, 1000 * m AS rps,
    CASE WHEN q < m * m THEN 0.0 ELSE 1000 * sqrt((q - m * m) / session_count) END AS rps_std,
    CAST(row_number() OVER (PARTITION BY config_level, date, geo_continent, country_code, domain, device_category, rtt_category ORDER BY 1000 * m DESC, bidder ASC) AS INTEGER) AS rn
  FROM st0_50_5_n1),
cs_50_5_n1_k10 AS (
  SELECT config_level, date, geo_continent, country_code, domain, device_category, rtt_category, array_to_string(list_sort(list(bidder)), ',') AS bidders
  FROM stats_50_5_n1 WHERE rn <= 10 GROUP BY config_level, date, geo_continent, country_code, domain, device_category, rtt_category),
c0_50_5_n1_k10 AS (SELECT * FROM cs_50_5_n1_k10 WHERE config_level = 0),
c1_50_5_n1_k10 AS (SELECT * FROM cs_50_5_n1_k10 WHERE config_level = 1),
c2_50_5_n1_k10 AS (SELECT * FROM cs_50_5_n1_k10 WHERE config_level = 2),
c5_50_5_n1_k10 AS (SELECT * FROM cs_50_5_n1_k10 WHERE config_level = 5),
spread_50_5_n1_k10 AS (
  SELECT c1.date, k.geo_country AS country_code, c1.bidders
  FROM c1_50_5_n1_k10 c1 JOIN continents k ON k.geo_continent = c1.geo_continent
  WHERE NOT EXISTS (SELECT 1 FROM c2_50_5_n1_k10 c2 WHERE c2.date = c1.date AND c2.country_code = k.geo_country)),
c12_50_5_n1_k10 AS (SELECT date, country_code, bidders FROM c2_50_5_n1_k10 UNION ALL SELECT date, country_code, bidders FROM spread_50_5_n1_k10),
k3_50_5_n1_k10 AS (
  SELECT x.* FROM cs_50_5_n1_k10 x LEFT JOIN c12_50_5_n1_k10 a ON a.date = x.date AND a.country_code = x.country_code
  LEFT JOIN c0_50_5_n1_k10 b ON b.date = x.date
  WHERE x.config_level = 3 AND coalesce(a.bidders, b.bidders) IS NOT NULL AND x.bidders <> coalesce(a.bidders, b.bidders)),
k4_50_5_n1_k10 AS (
  SELECT x.* FROM cs_50_5_n1_k10 x
  LEFT JOIN k3_50_5_n1_k10 p ON p.date = x.date AND p.country_code = x.country_code AND p.device_category = x.device_category
  LEFT JOIN c12_50_5_n1_k10 a ON a.date = x.date AND a.country_code = x.country_code
  LEFT JOIN c0_50_5_n1_k10 b ON b.date = x.date
  WHERE x.config_level = 4 AND coalesce(p.bidders, a.bidders, b.bidders) IS NOT NULL
    AND x.bidders <> coalesce(p.bidders, a.bidders, b.bidders)),
k6_50_5_n1_k10 AS (
  SELECT x.* FROM cs_50_5_n1_k10 x JOIN c5_50_5_n1_k10 p ON p.date = x.date AND p.country_code = x.country_code AND p.domain = x.domain
  WHERE x.config_level = 6 AND x.bidders <> p.bidders),
k7_50_5_n1_k10 AS (
  SELECT x.* FROM cs_50_5_n1_k10 x
  LEFT JOIN k6_50_5_n1_k10 q ON q.date = x.date AND q.country_code = x.country_code AND q.domain = x.domain
    AND q.device_category = x.device_category
  LEFT JOIN c5_50_5_n1_k10 p ON p.date = x.date AND p.country_code = x.country_code AND p.domain = x.domain
  WHERE x.config_level = 7 AND coalesce(q.bidders, p.bidders) IS NOT NULL AND x.bidders <> coalesce(q.bidders, p.bidders)),
cons_50_5_n1_k10 AS (
  SELECT date, 'default' AS country_code, 'default' AS domain, 'default' AS device_category, 'default' AS rtt_category,
    0 AS config_level, string_split(bidders, ',') AS bidders FROM c0_50_5_n1_k10
  UNION ALL SELECT date, country_code, 'default', 'default', 'default', 1, string_split(bidders, ',') FROM spread_50_5_n1_k10
  UNION ALL SELECT date, country_code, 'default', 'default', 'default', 2, string_split(bidders, ',') FROM c2_50_5_n1_k10
  UNION ALL SELECT date, country_code, 'default', device_category, 'default', 3, string_split(bidders, ',') FROM k3_50_5_n1_k10
  UNION ALL SELECT date, country_code, 'default', device_category, rtt_category, 4, string_split(bidders, ',') FROM k4_50_5_n1_k10
  UNION ALL SELECT date, country_code, domain, 'default', 'default', 5, string_split(bidders, ',') FROM c5_50_5_n1_k10
  UNION ALL SELECT date, country_code, domain, device_category, 'default', 6, string_split(bidders, ',') FROM k6_50_5_n1_k10
  UNION ALL SELECT date, country_code, domain, device_category, rtt_category, 7, string_split(bidders, ',') FROM k7_50_5_n1_k10),
sm_50_5_n7 AS (
  SELECT config_level, date, bidder, geo_continent, country_code, domain, device_category, rtt_category,
    sum(session_count) OVER w AS session_count, sum(revenue) OVER w AS revenue, sum(revenue_sq) OVER w AS revenue_sq
  FROM moments
  WINDOW w AS (PARTITION BY config_level, bidder, geo_continent, country_code, domain, device_category, rtt_category ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)),
kept_50_5_n7 AS (
  SELECT m.*, sum(session_count) OVER (PARTITION BY config_level, date, geo_continent, country_code, domain, device_category, rtt_category) AS all_bidder_session_count
  FROM sm_50_5_n7 m WHERE session_count > 5 AND date >= (SELECT min(date) FROM facts) + 6),
st0_50_5_n7 AS (SELECT *, revenue / session_count AS m, revenue_sq / session_count AS q FROM kept_50_5_n7 WHERE all_bidder_session_count > 50),
stats_50_5_n7 AS (
  SELECT config_level, date, bidder, geo_continent, country_code, domain, device_category, rtt_category, session_count, 1000 * m AS rps,
    CASE WHEN q < m * m THEN 0.0 ELSE 1000 * sqrt((q - m * m) / session_count) END AS rps_std,
    CAST(row_number() OVER (PARTITION BY config_level, date, geo_continent, country_code, domain, device_category, rtt_category ORDER BY 1000 * m DESC, bidder ASC) AS INTEGER) AS rn
  FROM st0_50_5_n7),
cs_50_5_n7_k10 AS (
  SELECT config_level, date, geo_continent, country_code, domain, device_category, rtt_category, array_to_string(list_sort(list(bidder)), ',') AS bidders
  FROM stats_50_5_n7 WHERE rn <= 10 GROUP BY config_level, date, geo_continent, country_code, domain, device_category, rtt_category),
c0_50_5_n7_k10 AS (SELECT * FROM cs_50_5_n7_k10 WHERE config_level = 0),
c1_50_5_n7_k10 AS (SELECT * FROM cs_50_5_n7_k10 WHERE config_level = 1),
c2_50_5_n7_k10 AS (SELECT * FROM cs_50_5_n7_k10 WHERE config_level = 2),
c5_50_5_n7_k10 AS (SELECT * FROM cs_50_5_n7_k10 WHERE config_level = 5),
spread_50_5_n7_k10 AS (
  SELECT c1.date, k.geo_country AS country_code, c1.bidders
  FROM c1_50_5_n7_k10 c1 JOIN continents k ON k.geo_continent = c1.geo_continent
  WHERE NOT EXISTS (SELECT 1 FROM c2_50_5_n7_k10 c2 WHERE c2.date = c1.date AND c2.country_code = k.geo_country)),
c12_50_5_n7_k10 AS (SELECT date, country_code, bidders FROM c2_50_5_n7_k10 UNION ALL SELECT date, country_code, bidders FROM spread_50_5_n7_k10),
k3_50_5_n7_k10 AS (
  SELECT x.* FROM cs_50_5_n7_k10 x LEFT JOIN c12_50_5_n7_k10 a ON a.date = x.date AND a.country_code = x.country_code
  LEFT JOIN c0_50_5_n7_k10 b ON b.date = x.date
  WHERE x.config_level = 3 AND coalesce(a.bidders, b.bidders) IS NOT NULL AND x.bidders <> coalesce(a.bidders, b.bidders)),
k4_50_5_n7_k10 AS (
  SELECT x.* FROM cs_50_5_n7_k10 x
  LEFT JOIN k3_50_5_n7_k10 p ON p.date = x.date AND p.country_code = x.country_code AND p.device_category = x.device_category
  LEFT JOIN c12_50_5_n7_k10 a ON a.date = x.date AND a.country_code = x.country_code
  LEFT JOIN c0_50_5_n7_k10 b ON b.date = x.date
  WHERE x.config_level = 4 AND coalesce(p.bidders, a.bidders, b.bidders) IS NOT NULL
    AND x.bidders <> coalesce(p.bidders, a.bidders, b.bidders)),
k6_50_5_n7_k10 AS (
  SELECT x.* FROM cs_50_5_n7_k10 x JOIN c5_50_5_n7_k10 p ON p.date = x.date AND p.country_code = x.country_code AND p.domain = x.domain
  WHERE x.config_level = 6 AND x.bidders <> p.bidders),
k7_50_5_n7_k10 AS (
  SELECT x.* FROM cs_50_5_n7_k10 x
  LEFT JOIN k6_50_5_n7_k10 q ON q.date = x.date AND q.country_code = x.country_code AND q.domain = x.domain
    AND q.device_category = x.device_category
  LEFT JOIN c5_50_5_n7_k10 p ON p.date = x.date AND p.country_code = x.country_code AND p.domain = x.domain
  WHERE x.config_level = 7 AND coalesce(q.bidders, p.bidders) IS NOT NULL AND x.bidders <> coalesce(q.bidders, p.bidders)),
cons_50_5_n7_k10 AS (
  SELECT date, 'default' AS country_code, 'default' AS domain, 'default' AS device_category, 'default' AS rtt_category,
    0 AS config_level, string_split(bidders, ',') AS bidders FROM c0_50_5_n7_k10
  UNION ALL SELECT date, country_code, 'default', 'default', 'default', 1, string_split(bidders, ',') FROM spread_50_5_n7_k10
  UNION ALL SELECT date, country_code, 'default', 'default', 'default', 2, string_split(bidders, ',') FROM c2_50_5_n7_k10
  UNION ALL SELECT date, country_code, 'default', device_category, 'default', 3, string_split(bidders, ',') FROM k3_50_5_n7_k10
  UNION ALL SELECT date, country_code, 'default', device_category, rtt_category, 4, string_split(bidders, ',') FROM k4_50_5_n7_k10
  UNION ALL SELECT date, country_code, domain, 'default', 'default', 5, string_split(bidders, ',') FROM c5_50_5_n7_k10
  UNION ALL SELECT date, country_code, domain, device_category, 'default', 6, string_split(bidders, ',') FROM k6_50_5_n7_k10
  UNION ALL SELECT date, country_code, domain, device_category, rtt_category, 7, string_split(bidders, ',') FROM k7_50_5_n7_k10),
cs_50_5_n7_k3 AS (
  SELECT config_level, date, geo_continent, country_code, domain, device_category, rtt_category, array_to_string(list_sort(list(bidder)), ',') AS bidders
  FROM stats_50_5_n7 WHERE rn <= 3 GROUP BY config_level, date, geo_continent, country_code, domain, device_category, rtt_category),
c0_50_5_n7_k3 AS (SELECT * FROM cs_50_5_n7_k3 WHERE config_level = 0),
c1_50_5_n7_k3 AS (SELECT * FROM cs_50_5_n7_k3 WHERE config_level = 1),
c2_50_5_n7_k3 AS (SELECT * FROM cs_50_5_n7_k3 WHERE config_level = 2),
c5_50_5_n7_k3 AS (SELECT * FROM cs_50_5_n7_k3 WHERE config_level = 5),
spread_50_5_n7_k3 AS (
  SELECT c1.date, k.geo_country AS country_code, c1.bidders
  FROM c1_50_5_n7_k3 c1 JOIN continents k ON k.geo_continent = c1.geo_continent
  WHERE NOT EXISTS (SELECT 1 FROM c2_50_5_n7_k3 c2 WHERE c2.date = c1.date AND c2.country_code = k.geo_country)),
c12_50_5_n7_k3 AS (SELECT date, country_code, bidders FROM c2_50_5_n7_k3 UNION ALL SELECT date, country_code, bidders FROM spread_50_5_n7_k3),
k3_50_5_n7_k3 AS (
  SELECT x.* FROM cs_50_5_n7_k3 x LEFT JOIN c12_50_5_n7_k3 a ON a.date = x.date AND a.country_code = x.country_code
  LEFT JOIN c0_50_5_n7_k3 b ON b.date = x.date
  WHERE x.config_level = 3 AND coalesce(a.bidders, b.bidders) IS NOT NULL AND x.bidders <> coalesce(a.bidders, b.bidders)),
k4_50_5_n7_k3 AS (
  SELECT x.* FROM cs_50_5_n7_k3 x
  LEFT JOIN k3_50_5_n7_k3 p ON p.date = x.date AND p.country_code = x.country_code AND p.device_category = x.device_category
  LEFT JOIN c12_50_5_n7_k3 a ON a.date = x.date AND a.country_code = x.country_code
  LEFT JOIN c0_50_5_n7_k3 b ON b.date = x.date
  WHERE x.config_level = 4 AND coalesce(p.bidders, a.bidders, b.bidders) IS NOT NULL
    AND x.bidders <> coalesce(p.bidders, a.bidders, b.bidders)),
k6_50_5_n7_k3 AS (
  SELECT x.* FROM cs_50_5_n7_k3 x JOIN c5_50_5_n7_k3 p ON p.date = x.date AND p.country_code = x.country_code AND p.domain = x.domain
  WHERE x.config_level = 6 AND x.bidders <> p.bidders),
k7_50_5_n7_k3 AS (
  SELECT x.* FROM cs_50_5_n7_k3 x
  LEFT JOIN k6_50_5_n7_k3 q ON q.date = x.date AND q.country_code = x.country_code AND q.domain = x.domain
    AND q.device_category = x.device_category
  LEFT JOIN c5_50_5_n7_k3 p ON p.date = x.date AND p.country_code = x.country_code AND p.domain = x.domain
  WHERE x.config_level = 7 AND coalesce(q.bidders, p.bidders) IS NOT NULL AND x.bidders <> coalesce(q.bidders, p.bidders)),
cons_50_5_n7_k3 AS (
  SELECT date, 'default' AS country_code, 'default' AS domain, 'default' AS device_category, 'default' AS rtt_category,
    0 AS config_level, string_split(bidders, ',') AS bidders FROM c0_50_5_n7_k3
  UNION ALL SELECT date, country_code, 'default', 'default', 'default', 1, string_split(bidders, ',') FROM spread_50_5_n7_k3
  UNION ALL SELECT date, country_code, 'default', 'default', 'default', 2, string_split(bidders, ',') FROM c2_50_5_n7_k3
  UNION ALL SELECT date, country_code, 'default', device_category, 'default', 3, string_split(bidders, ',') FROM k3_50_5_n7_k3
  UNION ALL SELECT date, country_code, 'default', device_category, rtt_category, 4, string_split(bidders, ',') FROM k4_50_5_n7_k3
  UNION ALL SELECT date, country_code, domain, 'default', 'default', 5, string_split(bidders, ',') FROM c5_50_5_n7_k3
  UNION ALL SELECT date, country_code, domain, device_category, 'default', 6, string_split(bidders, ',') FROM k6_50_5_n7_k3
  UNION ALL SELECT date, country_code, domain, device_category, rtt_category, 7, string_split(bidders, ',') FROM k7_50_5_n7_k3)
