-- include: sample_diagnostics
SELECT * FROM trend
