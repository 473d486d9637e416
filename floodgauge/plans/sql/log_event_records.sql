SELECT event_no, ip, timestamp_iso, original_time, method, url, status, delta_t FROM log_events
