SELECT * FROM request_events
UNION ALL
SELECT NULL, ip, timestamp_iso, original_time, method, url, status, delta_t FROM decoded_messages
