-- include: sample_consolidation
SELECT 'consolidated_1_1_50_5' AS strategy, date, sum(revenue) AS revenue FROM cons_revenue GROUP BY date
