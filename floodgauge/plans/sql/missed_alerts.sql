WITH anomalies AS (
    SELECT *, age - row_number() OVER (PARTITION BY run_id ORDER BY age) AS burst
    FROM series_entries
    JOIN run_rules USING (run_id)
    WHERE request_count > threshold
), sightings AS (
    SELECT run_id, window_end, batch_id
    FROM series_by_batch
    JOIN run_rules USING (run_id)
    WHERE age <= lookback AND request_count > threshold
)
SELECT run_id, min(window_end) AS first_window_end, max(window_end) AS last_window_end,
       max(request_count) AS peak_count, min(batch_id) AS first_alert_batch,
       first_alert_batch IS NULL AS missed
FROM anomalies
LEFT JOIN sightings USING (run_id, window_end)
GROUP BY run_id, burst
