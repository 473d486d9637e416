SELECT window_start,
       count(*) FILTER (origin = 'line') AS line_count,
       count(*) FILTER (origin = 'event') AS event_count,
       count(*) FILTER (origin = 'message') AS message_count,
       count(*) AS request_count,
       count(*) > 300 AS is_anomaly
FROM (
    SELECT window_start, 'line' AS origin FROM windowed_lines WHERE counted
    UNION ALL SELECT window_start, 'event' FROM windowed_requests
    UNION ALL SELECT window_start, 'message' FROM windowed_messages
)
GROUP BY window_start
