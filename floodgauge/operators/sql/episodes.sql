-- Maximal unions of anomalous windows that overlap or touch.
WITH marked AS (
    SELECT *, coalesce(lag(window_end) OVER (ORDER BY window_start) < window_start, true) AS opens
    FROM window_counts
    WHERE request_count > 300
)
SELECT min(window_start) AS episode_start,
       max(window_end) AS episode_end,
       count(*) AS window_count,
       max(request_count) AS peak_count,
       first(window_start ORDER BY request_count DESC, window_start) AS peak_window_start
FROM (SELECT *, sum(opens::INT) OVER (ORDER BY window_start) AS episode_no FROM marked)
GROUP BY episode_no
