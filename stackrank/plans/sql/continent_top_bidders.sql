-- include: sample_chain
SELECT date, geo_continent, rn, bidder, rps, session_count FROM (
  SELECT date, geo_continent, bidder, session_count, 1000 * (revenue / session_count) AS rps,
    CAST(row_number() OVER (PARTITION BY date, geo_continent ORDER BY 1000 * (revenue / session_count) DESC, bidder)
      AS INTEGER) AS rn
  FROM moments WHERE config_level = 1 AND session_count > 0)
WHERE rn <= 3
