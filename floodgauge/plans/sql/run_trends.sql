SELECT run_id, strftime(window_end, '%Y-%m-%d %H:%M:%S') AS latest_window_end,
       request_count AS latest_count,
       lag(request_count, 1, 0) OVER (PARTITION BY run_id ORDER BY window_end) AS previous_count,
       latest_count - previous_count AS count_change
FROM series_entries
QUALIFY age = 1
