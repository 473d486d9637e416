SELECT grain, date_trunc(grain, moment)::TIMESTAMP AS period_start,
       count(*) FILTER (in_window IS NULL) AS request_count,
       max(in_window) AS peak_window_count,
       count(*) FILTER (in_window > 300) AS anomalous_windows
FROM (
    SELECT *, unnest(['minute', 'hour', 'day']) AS grain
    FROM (
        SELECT window_start AS moment, request_count AS in_window FROM window_counts
        UNION ALL SELECT event_time, NULL FROM counted_requests
    )
)
GROUP BY ALL
