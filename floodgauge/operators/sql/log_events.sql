-- The valid lines as events.
SELECT *,
       row_number() OVER in_order AS event_no,
       strftime(event_time, '%Y-%m-%dT%H:%M:%S') AS timestamp_iso,
       greatest(epoch(event_time - lag(event_time) OVER in_order), 0) AS delta_t
FROM inspected_lines
WHERE event_time IS NOT NULL
WINDOW in_order AS (ORDER BY line_no)
