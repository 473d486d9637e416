-- Each run's series, with the age of every entry: 1 for the newest.
SELECT run_id, window_end, max(request_count) AS request_count,
       row_number() OVER (PARTITION BY run_id ORDER BY window_end DESC)::INT AS age
FROM cleaned_metrics
GROUP BY run_id, window_end
