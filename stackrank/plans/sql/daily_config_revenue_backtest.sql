-- include: sample_scoring
SELECT 'daily_1_1_50_5' AS strategy, date, sum(revenue) AS revenue FROM daily_revenue GROUP BY date
