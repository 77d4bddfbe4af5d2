-- include: sample_chain
,
zpairs AS (
  SELECT a.config_level, a.rn AS rn_1, b.rn - a.rn AS rn_1_2,
    least(abs(a.rps - b.rps) / sqrt(a.rps_std * a.rps_std + b.rps_std * b.rps_std), 2.5) AS z
  FROM stats a JOIN stats b
    ON a.config_level = b.config_level AND a.date = b.date AND a.geo_continent IS NOT DISTINCT FROM b.geo_continent AND a.country_code IS NOT DISTINCT FROM b.country_code AND a.domain IS NOT DISTINCT FROM b.domain AND a.device_category IS NOT DISTINCT FROM b.device_category AND a.rtt_category IS NOT DISTINCT FROM b.rtt_category AND b.rn > a.rn AND b.rn - a.rn <= 4
  WHERE a.rps_std > 0 AND b.rps_std > 0),
zrange AS (
  SELECT config_level, rn_1_2, rn_1,
    CASE WHEN min(z) = max(z) THEN min(z) - 0.5 ELSE min(z) END AS lo,
    CASE WHEN min(z) = max(z) THEN max(z) + 0.5 ELSE max(z) END AS hi
  FROM zpairs GROUP BY config_level, rn_1_2, rn_1),
zbins AS (
  SELECT r.config_level, r.rn_1_2, r.rn_1, r.lo, (r.hi - r.lo) / 100.0 AS w, CAST(t.b AS INTEGER) AS bin
  FROM zrange r CROSS JOIN range(1, 101) t(b)),
zcounts AS (
  SELECT g.config_level, g.rn_1_2, g.rn_1, g.bin, count(z.z) AS n
  FROM zbins g LEFT JOIN zpairs z
    ON z.config_level = g.config_level AND z.rn_1_2 = g.rn_1_2 AND z.rn_1 = g.rn_1
   AND z.z >= g.lo + (g.bin - 1) * g.w
   AND (z.z < g.lo + g.bin * g.w OR g.bin = 100)
  GROUP BY g.config_level, g.rn_1_2, g.rn_1, g.bin),
zhist AS (
  SELECT g.config_level, g.rn_1_2, g.rn_1, g.bin, g.lo + (g.bin - 1) * g.w AS left_edge, c.n AS count
  FROM zbins g JOIN zcounts c USING (config_level, rn_1_2, rn_1, bin)),
summary AS (
  SELECT CAST(config_level AS VARCHAR) AS scope, bidder, rn, count(*) AS count,
    CAST(sum(session_count) AS BIGINT) AS session_count, avg(rps) AS rps
  FROM stats GROUP BY config_level, bidder, rn
  UNION ALL
  SELECT 'combined', bidder, rn, count(*), CAST(sum(session_count) AS BIGINT), avg(rps) FROM stats GROUP BY bidder, rn),
summary2 AS (SELECT *, session_count * rps AS revenue FROM summary),
grid AS (
  SELECT b.scope, b.bidder, r.rn
  FROM (SELECT DISTINCT scope, bidder FROM summary2) b JOIN (SELECT DISTINCT scope, rn FROM summary2) r USING (scope)),
metrics AS (
  SELECT g.scope, m.metric, g.bidder, g.rn,
    coalesce(CASE m.metric WHEN 'count' THEN CAST(s.count AS DOUBLE) WHEN 'session_count' THEN CAST(s.session_count AS DOUBLE)
                 ELSE s.revenue END, 0.0) AS value
  FROM grid g CROSS JOIN (VALUES ('count'), ('session_count'), ('revenue')) m(metric)
  LEFT JOIN summary2 s ON s.scope = g.scope AND s.bidder = g.bidder AND s.rn = g.rn),
cdf AS (
  SELECT *, CASE WHEN sum(value) OVER (PARTITION BY scope, metric, bidder) <> 0
    THEN 100.0 * sum(value) OVER (PARTITION BY scope, metric, bidder ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         / sum(value) OVER (PARTITION BY scope, metric, bidder) END AS cum_pct
  FROM metrics),
cdf_order AS (
  SELECT scope, metric, bidder,
    CAST(row_number() OVER (PARTITION BY scope, metric ORDER BY avg(cum_pct) DESC NULLS LAST, bidder) AS INTEGER) AS series_rank
  FROM cdf GROUP BY scope, metric, bidder),
trend AS (
  SELECT config_level, date, bidder, avg(rn) AS rn, count(*) AS count, CAST(sum(session_count) AS BIGINT) AS session_count,
    avg(rps) AS rps
  FROM stats
  WHERE (country_code IS NULL OR country_code = 'US') AND (device_category IS NULL OR device_category = 'desktop')
  GROUP BY config_level, date, bidder),
trend_last AS (
  SELECT t.config_level, t.bidder, t.rn, t.rps FROM trend t
  JOIN (SELECT config_level, max(date) AS d FROM trend GROUP BY config_level) m
    ON m.config_level = t.config_level AND m.d = t.date),
trend_bidders AS (
  SELECT b.config_level, b.bidder,
    CAST(row_number() OVER (PARTITION BY b.config_level ORDER BY l.rn DESC NULLS LAST, b.bidder) AS INTEGER) AS rn_order,
    CAST(row_number() OVER (PARTITION BY b.config_level ORDER BY l.rps DESC NULLS LAST, b.bidder) AS INTEGER) AS rps_order
  FROM (SELECT DISTINCT config_level, bidder FROM trend) b
  LEFT JOIN trend_last l ON l.config_level = b.config_level AND l.bidder = b.bidder)
