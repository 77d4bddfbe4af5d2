-- include: sample_strategies
SELECT strategy, total,
  CASE WHEN (SELECT total FROM totals WHERE strategy = 'daily_1_1_50_5') <> 0 AND (SELECT count(*) FROM complete) > 0
       THEN (total / (SELECT total FROM totals WHERE strategy = 'daily_1_1_50_5') - 1.0) * 100.0 END AS uplift_pct
FROM totals
