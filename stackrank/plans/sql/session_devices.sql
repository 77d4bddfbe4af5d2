-- include: sample_chain
SELECT session_id, device_class, os, device_category FROM devices
