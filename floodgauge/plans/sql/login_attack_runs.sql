WITH attempts AS (
    SELECT * FROM dated_events
    WHERE method = 'POST' AND event_time IS NOT NULL AND ip IS NOT NULL AND url IS NOT NULL
), failures AS (
    SELECT *, coalesce(
        lag(event_time) OVER (PARTITION BY ip, url ORDER BY event_time)
            < event_time - INTERVAL 60 SECOND,
        true
    ) AS opens
    FROM attempts
    WHERE status = 401
), runs AS (
    SELECT ip, url, min(event_time) AS first_failure, max(event_time) AS last_failure,
           count(*) AS failure_count
    FROM (
        SELECT *, sum(opens::INT) OVER (PARTITION BY ip, url ORDER BY event_time) AS run_no
        FROM failures
    )
    GROUP BY ip, url, run_no
)
SELECT *, (
    SELECT min(event_time)
    FROM attempts
    WHERE status = 200 AND ip = runs.ip AND url = runs.url
      AND event_time BETWEEN first_failure AND last_failure + INTERVAL 60 SECOND
) AS success_at
FROM runs
WHERE failure_count >= 10
