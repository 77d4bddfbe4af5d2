-- include: sample_diagnostics
SELECT scope, bidder, rn, count, session_count, rps, revenue FROM summary2
