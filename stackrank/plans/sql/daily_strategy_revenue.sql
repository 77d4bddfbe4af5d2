-- include: sample_scoring
SELECT date, sum(revenue) AS revenue FROM daily_revenue GROUP BY date
