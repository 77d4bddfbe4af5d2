-- include: sample_scoring
SELECT 'coarse_daily_1_1_50_5' AS strategy, date, sum(revenue) AS revenue FROM coarse_revenue GROUP BY date
