WITH candidates AS (
    SELECT unnest([20, 50, 100, 200, 300, 500, 1000]) AS threshold
), usable AS (
    SELECT * FROM attack_reports WHERE ended_at >= started_at
), flagged AS (
    SELECT *, coalesce(
        lag(window_end) OVER (PARTITION BY threshold ORDER BY window_start) < window_start, true
    ) AS opens
    FROM candidates
    JOIN window_counts ON request_count > threshold
)
SELECT threshold,
       count(DISTINCT window_start) AS flagged_windows,
       count(DISTINCT window_start) FILTER (opens) AS episodes,
       count(DISTINCT window_start) FILTER (report_id IS NOT NULL) AS true_windows,
       count(DISTINCT report_id) AS reports_caught,
       true_windows / nullif(flagged_windows, 0) AS window_precision,
       count(DISTINCT report_id) / nullif((SELECT count(*) FROM usable), 0) AS report_recall
FROM candidates
LEFT JOIN flagged USING (threshold)
LEFT JOIN usable ON window_start <= ended_at AND window_end > started_at
GROUP BY threshold
