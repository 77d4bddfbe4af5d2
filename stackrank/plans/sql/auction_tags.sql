SELECT server_time, partition_date,
    substr(list_filter(kvps, lambda e: contains(e, 'fs_auction_id='))[1], strpos(list_filter(kvps, lambda e: contains(e, 'fs_auction_id='))[1], 'fs_auction_id=') + 14) AS fs_auction_id,
    substr(list_filter(kvps, lambda e: contains(e, 'fs_clientservermask='))[1], strpos(list_filter(kvps, lambda e: contains(e, 'fs_clientservermask='))[1], 'fs_clientservermask=') + 20) AS fs_clientservermask,
    substr(list_filter(kvps, lambda e: contains(e, 'fs_testgroup='))[1], strpos(list_filter(kvps, lambda e: contains(e, 'fs_testgroup='))[1], 'fs_testgroup=') + 13) AS fs_testgroup,
    substr(list_filter(kvps, lambda e: contains(e, 'floors_rtt='))[1], strpos(list_filter(kvps, lambda e: contains(e, 'floors_rtt='))[1], 'floors_rtt=') + 11) AS floors_rtt,
    substr(list_filter(kvps, lambda e: contains(e, 'fs_session_id='))[1], strpos(list_filter(kvps, lambda e: contains(e, 'fs_session_id='))[1], 'fs_session_id=') + 14) AS fs_session_id,
    CAST(coalesce(len(list_filter(kvps, lambda e: starts_with(e, 'fs_auction_id=') OR starts_with(e, 'fs_clientservermask=') OR starts_with(e, 'fs_testgroup=') OR starts_with(e, 'floors_rtt=') OR starts_with(e, 'fs_session_id='))), 0) AS INTEGER) AS prefix_count
FROM auction_events
