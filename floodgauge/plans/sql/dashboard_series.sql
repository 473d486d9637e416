SELECT run_id, window_end, row_number() OVER oldest_first::INT AS series_no, request_count,
       max(request_count) OVER (oldest_first ROWS 2 PRECEDING) AS recent_peak
FROM series_entries
JOIN run_rules USING (run_id)
WHERE age <= served
WINDOW oldest_first AS (PARTITION BY run_id ORDER BY window_end)
