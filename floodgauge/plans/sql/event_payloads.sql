SELECT event_no,
       to_json(struct_pack(ip, timestamp_iso, original_time, method, url, status, delta_t))::VARCHAR
           AS payload
FROM request_events
