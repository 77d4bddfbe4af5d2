-- include: sample_period_scoring
SELECT 'week' AS strategy, date, sum(revenue) AS revenue FROM week_revenue GROUP BY date
