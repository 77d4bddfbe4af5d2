-- include: sample_diagnostics
SELECT c.scope, c.metric, c.bidder, c.rn, c.value, c.cum_pct, o.series_rank FROM cdf c JOIN cdf_order o USING (scope, metric, bidder)
