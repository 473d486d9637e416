SELECT run_id,
       strftime(max(window_end), '%Y-%m-%d %H:%M:%S') AS latest_window_end,
       max(request_count) FILTER (age = 1) AS latest_count,
       CASE WHEN count(age) > 0 THEN coalesce(max(request_count) FILTER (age = 2), 0) END
           AS previous_count,
       latest_count - previous_count AS count_change,
       max(request_count) FILTER (age <= 3) AS recent_peak,
       coalesce(max(request_count) FILTER (age <= served), 0) AS series_peak,
       CASE WHEN count(age) = 0 THEN 'waiting'
            WHEN bool_or(age <= lookback AND request_count > threshold) THEN 'alert'
            ELSE 'ok' END AS state
FROM run_rules
LEFT JOIN series_entries USING (run_id)
GROUP BY run_id
