-- The same chain over every raw partition, keeping sessions of any date (the streaming result).
WITH
ae AS (SELECT * FROM auction_events WHERE partition_date BETWEEN DATE '1900-01-01' AND DATE '2999-12-31'),
parsed0 AS (
  SELECT epoch_ms(server_time) AS ts,
    DATE '1970-01-01' + CAST(floor(server_time / 86400000.0) AS INTEGER) AS date,
    placement_id, iso AS country_code,
    translate(regexp_extract(CASE WHEN strpos(page_url, '://') > 0 THEN substr(page_url, strpos(page_url, '://') + 3) ELSE page_url END, '^[^/?#:]*', 0), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
    substr(list_filter(kvps, lambda e: contains(e, 'fs_auction_id='))[1], strpos(list_filter(kvps, lambda e: contains(e, 'fs_auction_id='))[1], 'fs_auction_id=') + 14) AS fs_auction_id,
    substr(list_filter(kvps, lambda e: contains(e, 'fs_clientservermask='))[1], strpos(list_filter(kvps, lambda e: contains(e, 'fs_clientservermask='))[1], 'fs_clientservermask=') + 20) AS fs_clientservermask,
    substr(list_filter(kvps, lambda e: contains(e, 'fs_testgroup='))[1], strpos(list_filter(kvps, lambda e: contains(e, 'fs_testgroup='))[1], 'fs_testgroup=') + 13) AS fs_testgroup,
    substr(list_filter(kvps, lambda e: contains(e, 'floors_rtt='))[1], strpos(list_filter(kvps, lambda e: contains(e, 'floors_rtt='))[1], 'floors_rtt=') + 11) AS floors_rtt,
    substr(list_filter(kvps, lambda e: contains(e, 'fs_session_id='))[1], strpos(list_filter(kvps, lambda e: contains(e, 'fs_session_id='))[1], 'fs_session_id=') + 14) AS fs_session_id,
    CAST(coalesce(len(list_filter(kvps, lambda e: starts_with(e, 'fs_auction_id=') OR starts_with(e, 'fs_clientservermask=') OR starts_with(e, 'fs_testgroup=') OR starts_with(e, 'floors_rtt=') OR starts_with(e, 'fs_session_id='))), 0) AS INTEGER) AS n_exp,
    CAST(coalesce(len(list_filter(kvps, lambda e: starts_with(e, 'fs_testgroup=') OR starts_with(e, 'fs_session_id=') OR starts_with(e, 'floors_rtt='))), 0) AS INTEGER) AS n_tr
  FROM ae),
hosts AS (SELECT DISTINCT host FROM parsed0 WHERE host IS NOT NULL),
cand AS (SELECT host, unnest(range(1, len(string_split(host, '.')) + 1)) AS j FROM hosts),
cand2 AS (SELECT host, j, array_to_string(string_split(host, '.')[len(string_split(host, '.')) - j + 1:], '.') AS suffix FROM cand),
best AS (SELECT c.host, max(c.j) AS j FROM cand2 c JOIN domain_suffixes s ON s.suffix = c.suffix GROUP BY c.host),
hd AS (
  SELECT h.host,
    CASE WHEN b.j IS NOT NULL AND len(string_split(h.host, '.')) > b.j
              AND string_split(h.host, '.')[len(string_split(h.host, '.')) - b.j] <> ''
         THEN array_to_string(string_split(h.host, '.')[len(string_split(h.host, '.')) - b.j:], '.') END AS domain
  FROM hosts h LEFT JOIN best b USING (host)),
parsed AS (SELECT p.*, hd.domain FROM parsed0 p LEFT JOIN hd USING (host) WHERE p.n_exp >= 5 OR p.n_tr >= 3),
ph AS (SELECT * FROM page_hits WHERE partition_date BETWEEN DATE '1900-01-01' AND DATE '2999-12-31'),
dev0 AS (SELECT session_id, min(device_class) AS device_class, min(os) AS os FROM ph WHERE session_id IS NOT NULL GROUP BY session_id),
rules AS (SELECT DISTINCT device_class, os, device_category FROM device_rules),
devices AS (
  SELECT d.session_id, d.device_class, d.os, coalesce(r.device_category, 'unknown') AS device_category
  FROM dev0 d LEFT JOIN rules r ON r.device_class = d.device_class AND r.os = d.os),
cohorts0 AS (
  SELECT p.*, coalesce(d.device_category, 'unknown') AS device_category,
    CASE WHEN regexp_full_match(p.floors_rtt, '-?[0-9]+') THEN TRY_CAST(p.floors_rtt AS BIGINT) END AS rtt
  FROM parsed p LEFT JOIN devices d ON d.session_id = p.fs_session_id),
bands AS (SELECT DISTINCT * FROM rtt_bands),
cohorts AS (
  SELECT c.*, coalesce(b.rtt_category, 'unknown') AS rtt_category
  FROM cohorts0 c LEFT JOIN bands b
    ON b.device_category = c.device_category AND c.rtt >= b.rtt_min AND (b.rtt_max IS NULL OR c.rtt < b.rtt_max)),
wins_w AS (SELECT * FROM bid_wins WHERE partition_date BETWEEN DATE '1900-01-01' AND DATE '2999-12-31'),
pairs AS (
  SELECT e.ts, e.date, e.placement_id, e.country_code, e.domain, e.fs_auction_id, e.fs_clientservermask,
    e.fs_session_id, e.device_category, e.rtt_category, w.bidder, w.cpm
  FROM cohorts e JOIN wins_w w ON w.auction_id = e.fs_auction_id AND w.placement_id = e.placement_id
  WHERE e.n_exp >= 5 AND e.fs_testgroup = 'experiment'),
sessions AS (
  SELECT country_code, domain, fs_clientservermask, fs_session_id, bidder AS winning_bidder, rtt_category,
    device_category, coalesce(round(sum(cpm)), 0) / 1e7 AS revenue, min(date) AS date, min(ts) AS ts
  FROM pairs GROUP BY country_code, domain, fs_clientservermask, fs_session_id, bidder, rtt_category, device_category
  HAVING min(date) BETWEEN DATE '1900-01-01' AND DATE '2999-12-30'),
expanded AS (
  SELECT s.*, CAST(unnest(range(1, length(s.fs_clientservermask) + 1)) AS INTEGER) AS bidder_position
  FROM sessions s WHERE s.fs_clientservermask IS NOT NULL AND length(s.fs_clientservermask) > 0),
statuses AS (
  SELECT x.date, x.country_code, x.domain, x.device_category, x.rtt_category, x.fs_session_id, x.fs_clientservermask,
    x.winning_bidder, x.revenue, x.bidder_position, substr(x.fs_clientservermask, x.bidder_position, 1) AS mask_value,
    bp.bidder, ms.status AS raw_status,
    CASE
      WHEN ms.status = 'disabled' AND x.date BETWEEN DATE '2024-08-28' AND DATE '2024-09-23'
           AND bp.bidder IN ('ix', 'rise', 'appnexus', 'rubicon', 'triplelift', 'pubmatic') THEN 'client'
      WHEN ms.status = 'disabled' AND x.date BETWEEN DATE '2024-09-24' AND DATE '2024-10-07'
           AND bp.bidder IN ('ix', 'rise', 'appnexus', 'rubicon', 'triplelift', 'pubmatic', 'yieldmo', 'sharethrough',
                             'criteo', 'medianet', 'openx', 'gumgum', 'yahoo', 'yahoossp') THEN 'client'
      WHEN ms.status = 'disabled' AND x.date >= DATE '2024-10-08'
           AND bp.bidder IN ('pubmatic', 'sharethrough', 'criteo', 'ix', 'rise', 'openx', 'rubicon', 'triplelift',
                             'yieldmo') THEN 'client'
      ELSE ms.status END AS status
  FROM expanded x
  LEFT JOIN bidder_positions bp ON bp.position = x.bidder_position
  LEFT JOIN mask_statuses ms ON ms.mask_value = substr(x.fs_clientservermask, x.bidder_position, 1)),
facts AS (
  SELECT date, bidder, status, country_code, domain, device_category, rtt_category,
    count(*) AS session_count,
    sum(CASE WHEN bidder = winning_bidder THEN revenue ELSE 0.0 END) AS revenue,
    sum(CASE WHEN bidder = winning_bidder THEN revenue * revenue ELSE 0.0 END) AS revenue_sq,
    CAST(sum(CASE WHEN bidder = winning_bidder THEN 1 ELSE 0 END) AS BIGINT) AS wins
  FROM statuses GROUP BY date, bidder, status, country_code, domain, device_category, rtt_category),
tsessions AS (
  SELECT country_code, domain, fs_session_id, rtt_category, device_category, min(date) AS date
  FROM cohorts WHERE n_tr >= 3 AND fs_testgroup IN ('experiment', 'optimised')
  GROUP BY country_code, domain, fs_session_id, rtt_category, device_category),
traffic AS (
  SELECT country_code, domain, rtt_category, device_category, date, count(*) AS session_count
  FROM tsessions WHERE date BETWEEN DATE '1900-01-01' AND DATE '2999-12-30'
  GROUP BY country_code, domain, rtt_category, device_category, date),
ef AS (
  SELECT f.*, c.geo_continent FROM facts f LEFT JOIN continents c ON c.geo_country = f.country_code
  WHERE f.status = 'client' AND f.bidder IS NOT NULL
    AND f.bidder NOT IN ('amazon', 'preGAMAuction', 'seedtag', 'justpremium', 'sonobi')),
moments AS (
  SELECT 0 AS config_level, date, bidder, NULL AS geo_continent, NULL AS country_code, NULL AS domain,
    NULL AS device_category, NULL AS rtt_category, sum(session_count) AS session_count, sum(revenue) AS revenue,
    sum(revenue_sq) AS revenue_sq FROM ef GROUP BY date, bidder
  UNION ALL
  SELECT 1, date, bidder, geo_continent, NULL, NULL, NULL, NULL, sum(session_count), sum(revenue), sum(revenue_sq)
  FROM ef WHERE length(geo_continent) > 0 GROUP BY date, bidder, geo_continent
  UNION ALL
  SELECT 2, date, bidder, geo_continent, country_code, NULL, NULL, NULL, sum(session_count), sum(revenue), sum(revenue_sq)
  FROM ef WHERE length(geo_continent) > 0 AND length(country_code) > 0 GROUP BY date, bidder, geo_continent, country_code
  UNION ALL
  SELECT 3, date, bidder, geo_continent, country_code, NULL, device_category, NULL, sum(session_count), sum(revenue), sum(revenue_sq)
  FROM ef WHERE length(geo_continent) > 0 AND length(country_code) > 0 AND length(device_category) > 0
  GROUP BY date, bidder, geo_continent, country_code, device_category
  UNION ALL
  SELECT 4, date, bidder, geo_continent, country_code, NULL, device_category, rtt_category, sum(session_count), sum(revenue), sum(revenue_sq)
  FROM ef WHERE length(geo_continent) > 0 AND length(country_code) > 0 AND length(device_category) > 0 AND length(rtt_category) > 0
  GROUP BY date, bidder, geo_continent, country_code, device_category, rtt_category
  UNION ALL
  SELECT 5, date, bidder, geo_continent, country_code, domain, NULL, NULL, sum(session_count), sum(revenue), sum(revenue_sq)
  FROM ef WHERE length(geo_continent) > 0 AND length(country_code) > 0 AND length(domain) > 0
  GROUP BY date, bidder, geo_continent, country_code, domain
  UNION ALL
  SELECT 6, date, bidder, geo_continent, country_code, domain, device_category, NULL, sum(session_count), sum(revenue), sum(revenue_sq)
  FROM ef WHERE length(geo_continent) > 0 AND length(country_code) > 0 AND length(domain) > 0 AND length(device_category) > 0
  GROUP BY date, bidder, geo_continent, country_code, domain, device_category
  UNION ALL
  SELECT 7, date, bidder, geo_continent, country_code, domain, device_category, rtt_category, sum(session_count), sum(revenue), sum(revenue_sq)
  FROM ef WHERE length(geo_continent) > 0 AND length(country_code) > 0 AND length(domain) > 0 AND length(device_category) > 0
    AND length(rtt_category) > 0
  GROUP BY date, bidder, geo_continent, country_code, domain, device_category, rtt_category),
kept AS (
  SELECT m.*, sum(session_count) OVER (PARTITION BY config_level, date, geo_continent, country_code, domain,
    device_category, rtt_category) AS all_bidder_session_count
  FROM moments m WHERE session_count > 5 AND date >= (SELECT min(date) FROM facts)),
stats0 AS (
  SELECT *, revenue / session_count AS m, revenue_sq / session_count AS q
  FROM kept WHERE all_bidder_session_count > 50),
stats AS (
  SELECT DATE '2024-10-19' AS processing_date, CAST(config_level AS INTEGER) AS config_level, date, bidder,
    geo_continent, country_code, domain, device_category, rtt_category, CAST(session_count AS BIGINT) AS session_count,
    CAST(all_bidder_session_count AS BIGINT) AS all_bidder_session_count, revenue, 1000 * m AS rps,
    CASE WHEN q < m * m THEN 0.0 ELSE 1000 * sqrt((q - m * m) / session_count) END AS rps_std,
    CAST(row_number() OVER (PARTITION BY config_level, date, geo_continent, country_code, domain, device_category,
      rtt_category ORDER BY 1000 * m DESC, bidder ASC) AS INTEGER) AS rn
  FROM stats0),
configs AS (
  SELECT config_level, date, geo_continent, country_code, domain, device_category, rtt_category,
    list(bidder ORDER BY rn) AS bidders
  FROM stats WHERE rn <= 3
  GROUP BY config_level, date, geo_continent, country_code, domain, device_category, rtt_category)
