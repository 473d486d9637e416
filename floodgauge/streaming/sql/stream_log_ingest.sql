SELECT log_file, row_number() OVER in_file AS file_event_no, ip, event_time, method, url, status,
       greatest(epoch(event_time - lag(event_time) OVER in_file), 0) AS delta_t
FROM inspected_lines
WHERE event_time IS NOT NULL
WINDOW in_file AS (PARTITION BY log_file ORDER BY line_no)
