SELECT run_id, coalesce(max(request_count) FILTER (age <= 40), 0) AS series_peak
FROM detector_runs
LEFT JOIN series_entries USING (run_id)
GROUP BY run_id
