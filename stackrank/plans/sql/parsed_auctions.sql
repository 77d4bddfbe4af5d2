-- include: sample_chain
SELECT ts, date, placement_id, country_code, domain, fs_auction_id, fs_clientservermask, fs_testgroup, floors_rtt, fs_session_id FROM parsed WHERE n_exp >= 5
