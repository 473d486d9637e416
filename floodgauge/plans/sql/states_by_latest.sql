SELECT run_id,
       CASE WHEN count(age) = 0 THEN 'waiting'
            WHEN bool_or(age = 1 AND request_count > 500) THEN 'alert'
            ELSE 'ok' END AS state
FROM detector_runs
LEFT JOIN series_entries USING (run_id)
GROUP BY run_id
