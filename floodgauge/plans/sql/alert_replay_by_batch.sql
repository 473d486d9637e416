SELECT run_id, batch_id, max(window_end) AS latest_window_end,
       max(request_count) FILTER (age = 1) AS latest_count,
       max(request_count) AS recent_peak,
       CASE WHEN bool_or(age <= lookback AND request_count > threshold) THEN 'alert' ELSE 'ok' END
           AS state
FROM series_by_batch
JOIN run_rules USING (run_id)
GROUP BY run_id, batch_id
