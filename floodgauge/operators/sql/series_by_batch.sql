-- The three newest entries of each run's series as it stood after each of its batches.
SELECT batches.run_id, batches.batch_id, window_end, max(request_count) AS request_count,
       row_number() OVER (PARTITION BY batches.run_id, batches.batch_id ORDER BY window_end DESC)
           AS age
FROM (SELECT DISTINCT run_id, batch_id FROM cleaned_metrics) batches
JOIN cleaned_metrics logged
    ON logged.run_id = batches.run_id AND logged.batch_id <= batches.batch_id
GROUP BY batches.run_id, batches.batch_id, window_end
QUALIFY age <= 3
