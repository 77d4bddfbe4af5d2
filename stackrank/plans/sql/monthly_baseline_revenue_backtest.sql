-- include: sample_period_scoring
SELECT 'month' AS strategy, date, sum(revenue) AS revenue FROM month_revenue GROUP BY date
