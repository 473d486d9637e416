SELECT ip, timestamp_iso, original_time, method, url, status, delta_t FROM replayed_events
