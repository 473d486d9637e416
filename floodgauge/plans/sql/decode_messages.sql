SELECT partition_no, offset_no, ip, timestamp_iso, original_time, method, url, status, delta_t,
       event_time, malformed
FROM decoded_messages
