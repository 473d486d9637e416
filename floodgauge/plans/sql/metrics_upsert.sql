SELECT run_id, window_end, max(request_count) AS request_count, max(batch_id) AS last_batch_id
FROM cleaned_metrics
GROUP BY run_id, window_end
