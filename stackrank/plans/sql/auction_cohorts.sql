-- include: sample_chain
SELECT ts, date, placement_id, country_code, domain, fs_auction_id, fs_clientservermask, fs_testgroup, fs_session_id, rtt, device_category, rtt_category FROM cohorts WHERE n_exp >= 5
