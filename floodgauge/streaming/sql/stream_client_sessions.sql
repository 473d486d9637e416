WITH marked AS (
    SELECT *, coalesce(
        lag(event_time) OVER (PARTITION BY ip ORDER BY event_time)
            < event_time - INTERVAL 30 MINUTE,
        true
    ) AS opens
    FROM counted_messages
    WHERE ip IS NOT NULL
)
SELECT ip, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS request_count, count(*) FILTER (status >= 400) AS failed_count
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY ip ORDER BY event_time) AS visit FROM marked)
GROUP BY ip, visit
