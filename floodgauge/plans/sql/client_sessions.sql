WITH gaps AS (
    SELECT *, epoch_us(event_time)
        - lag(epoch_us(event_time)) OVER (PARTITION BY ip ORDER BY event_time, event_no) AS gap_us,
        coalesce(gap_us > 1800000000, true) AS opens
    FROM counted_requests
    WHERE ip IS NOT NULL
)
SELECT ip, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS request_count, count(DISTINCT path) AS path_count,
       first(path ORDER BY event_time, event_no) AS entry_path,
       last(path ORDER BY event_time, event_no) AS exit_path,
       quantile_disc(gap_us, 0.5) FILTER (NOT opens) AS median_gap_us
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY ip ORDER BY event_time) AS visit FROM gaps)
GROUP BY ip, visit
