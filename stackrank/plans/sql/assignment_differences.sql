-- include: sample_parameter_grid
,
configs7 AS (
  SELECT config_level, date, geo_continent, country_code, domain, device_category, rtt_category, list(bidder ORDER BY rn) AS bidders
  FROM stats_50_5_n7 WHERE rn <= 3 GROUP BY config_level, date, geo_continent, country_code, domain, device_category, rtt_category),
mt AS (SELECT t.*, c.geo_country, c.geo_continent FROM traffic t JOIN continents c ON c.geo_country = t.country_code),
full7_cand AS (
  SELECT t.date, t.country_code, t.domain, t.device_category, t.rtt_category, c.config_level, c.bidders
  FROM mt t JOIN configs7 c ON c.date = t.date - 1 AND ((c.config_level IN (0))
       OR (c.config_level IN (1) AND c.geo_continent = t.geo_continent)
       OR (c.config_level IN (2) AND c.geo_continent = t.geo_continent AND c.country_code = t.country_code)
       OR (c.config_level IN (3) AND c.geo_continent = t.geo_continent AND c.country_code = t.country_code AND c.device_category = t.device_category)
       OR (c.config_level IN (4) AND c.geo_continent = t.geo_continent AND c.country_code = t.country_code AND c.device_category = t.device_category AND c.rtt_category = t.rtt_category)
       OR (c.config_level IN (5) AND c.geo_continent = t.geo_continent AND c.country_code = t.country_code AND c.domain = t.domain)
       OR (c.config_level IN (6) AND c.geo_continent = t.geo_continent AND c.country_code = t.country_code AND c.domain = t.domain AND c.device_category = t.device_category)
       OR (c.config_level IN (7) AND c.geo_continent = t.geo_continent AND c.country_code = t.country_code AND c.domain = t.domain AND c.device_category = t.device_category AND c.rtt_category = t.rtt_category))),
full7_best AS (
  SELECT date, country_code, domain, device_category, rtt_category, max(config_level) AS lvl
  FROM full7_cand GROUP BY date, country_code, domain, device_category, rtt_category),
full7 AS (
  SELECT t.date, t.geo_continent, t.country_code, t.domain, t.device_category, t.rtt_category, c.bidders
  FROM mt t
  LEFT JOIN full7_best b ON b.date = t.date AND b.country_code IS NOT DISTINCT FROM t.country_code AND b.domain IS NOT DISTINCT FROM t.domain AND b.device_category IS NOT DISTINCT FROM t.device_category AND b.rtt_category IS NOT DISTINCT FROM t.rtt_category
  LEFT JOIN full7_cand c ON c.date = t.date AND c.country_code IS NOT DISTINCT FROM t.country_code AND c.domain IS NOT DISTINCT FROM t.domain AND c.device_category IS NOT DISTINCT FROM t.device_category AND c.rtt_category IS NOT DISTINCT FROM t.rtt_category AND c.config_level = b.lvl),
cons7_cand AS (
  SELECT t.date, t.country_code, t.domain, t.device_category, t.rtt_category, c.config_level, c.bidders
  FROM mt t JOIN cons_50_5_n7_k3 c ON c.date = t.date - 1 AND ((c.config_level IN (7) AND c.country_code = t.country_code AND c.domain = t.domain AND c.device_category = t.device_category AND c.rtt_category = t.rtt_category)
       OR (c.config_level IN (6) AND c.country_code = t.country_code AND c.domain = t.domain AND c.device_category = t.device_category)
       OR (c.config_level IN (5) AND c.country_code = t.country_code AND c.domain = t.domain)
       OR (c.config_level IN (4) AND c.country_code = t.country_code AND c.device_category = t.device_category AND c.rtt_category = t.rtt_category)
       OR (c.config_level IN (3) AND c.country_code = t.country_code AND c.device_category = t.device_category)
       OR (c.config_level IN (1, 2) AND c.country_code = t.country_code)
       OR (c.config_level IN (0)))),
cons7_best AS (
  SELECT date, country_code, domain, device_category, rtt_category, max(config_level) AS lvl
  FROM cons7_cand GROUP BY date, country_code, domain, device_category, rtt_category),
cons7 AS (
  SELECT t.date, t.geo_continent, t.country_code, t.domain, t.device_category, t.rtt_category, c.bidders
  FROM mt t
  LEFT JOIN cons7_best b ON b.date = t.date AND b.country_code IS NOT DISTINCT FROM t.country_code AND b.domain IS NOT DISTINCT FROM t.domain AND b.device_category IS NOT DISTINCT FROM t.device_category AND b.rtt_category IS NOT DISTINCT FROM t.rtt_category
  LEFT JOIN cons7_cand c ON c.date = t.date AND c.country_code IS NOT DISTINCT FROM t.country_code AND c.domain IS NOT DISTINCT FROM t.domain AND c.device_category IS NOT DISTINCT FROM t.device_category AND c.rtt_category IS NOT DISTINCT FROM t.rtt_category AND c.config_level = b.lvl),
fa AS (SELECT date, geo_continent, country_code, domain, device_category, rtt_category, array_to_string(list_sort(bidders), ',') AS b FROM full7 WHERE bidders IS NOT NULL AND len(bidders) > 0),
ca AS (SELECT date, geo_continent, country_code, domain, device_category, rtt_category, array_to_string(list_sort(bidders), ',') AS b FROM cons7 WHERE bidders IS NOT NULL AND len(bidders) > 0)
SELECT f.date, f.geo_continent, f.country_code, f.domain, f.device_category, f.rtt_category, f.b AS bidders_full, c.b AS bidders_consolidated
FROM fa f JOIN ca c ON f.date IS NOT DISTINCT FROM c.date AND f.geo_continent IS NOT DISTINCT FROM c.geo_continent AND f.country_code IS NOT DISTINCT FROM c.country_code AND f.domain IS NOT DISTINCT FROM c.domain AND f.device_category IS NOT DISTINCT FROM c.device_category AND f.rtt_category IS NOT DISTINCT FROM c.rtt_category
WHERE f.b <> c.b
