WITH anomalies AS (
    SELECT window_start, window_end, count(*) AS request_count,
           coalesce(lag(window_end) OVER (ORDER BY window_start) < window_start, true) AS opens
    FROM windowed_messages
    GROUP BY window_start, window_end
    HAVING count(*) > 300
)
SELECT min(window_start) AS episode_start, max(window_end) AS episode_end,
       count(*) AS window_count, max(request_count) AS peak_count
FROM (SELECT *, sum(opens::INT) OVER (ORDER BY window_start) AS incident FROM anomalies)
GROUP BY incident
