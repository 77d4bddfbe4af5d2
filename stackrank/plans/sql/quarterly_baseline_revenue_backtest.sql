-- include: sample_period_scoring
SELECT 'quarter' AS strategy, date, sum(revenue) AS revenue FROM quarter_revenue GROUP BY date
