-- The count of every minute from the first to the last non-empty one.
WITH busy AS (
    SELECT date_trunc('minute', event_time) AS minute_start, count(*) AS requests
    FROM counted_requests
    GROUP BY ALL
)
SELECT minute_start, coalesce(requests, 0) AS request_count
FROM (
    SELECT unnest(generate_series(min(minute_start), max(minute_start), INTERVAL 1 MINUTE))
        AS minute_start
    FROM busy
)
LEFT JOIN busy USING (minute_start)
