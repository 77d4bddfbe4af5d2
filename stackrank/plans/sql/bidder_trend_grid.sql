-- include: sample_diagnostics
SELECT g.config_level, g.date, g.bidder, t.rn, t.rps, b.rn_order, b.rps_order
FROM (SELECT d.config_level, d.date, b.bidder FROM (SELECT DISTINCT config_level, date FROM trend) d
      JOIN (SELECT DISTINCT config_level, bidder FROM trend) b USING (config_level)) g
LEFT JOIN trend t ON t.config_level = g.config_level AND t.date = g.date AND t.bidder = g.bidder
JOIN trend_bidders b ON b.config_level = g.config_level AND b.bidder = g.bidder
