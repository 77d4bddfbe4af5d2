-- include: sample_strategies
SELECT date, strategy, revenue FROM revenue_table
