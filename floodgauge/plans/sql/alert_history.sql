WITH judged AS (
    SELECT *,
           lead(window_end) OVER oldest_first AS next_end,
           max(request_count) OVER (oldest_first ROWS lookback - 1 PRECEDING) > threshold
               AS alerting
    FROM series_entries
    JOIN run_rules USING (run_id)
    WINDOW oldest_first AS (PARTITION BY run_id ORDER BY window_end)
)
SELECT run_id, min(window_end) AS raised_at, max(window_end) AS last_alert_at,
       last(next_end ORDER BY window_end) AS cleared_at,
       count(*) AS entry_count, max(request_count) AS peak_count
FROM (
    SELECT *, age - row_number() OVER (PARTITION BY run_id ORDER BY age) AS stretch
    FROM judged
    WHERE alerting
)
GROUP BY run_id, stretch
