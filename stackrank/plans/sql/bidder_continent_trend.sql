-- include: sample_diagnostics
SELECT config_level, date, bidder, geo_continent, avg(rn) AS rn, count(*) AS count,
  CAST(sum(session_count) AS BIGINT) AS session_count, avg(rps) AS rps
FROM stats WHERE config_level >= 1 GROUP BY config_level, date, bidder, geo_continent
