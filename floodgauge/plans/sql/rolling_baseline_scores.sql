SELECT window_start, request_count, total / 150 AS baseline_mean,
       sqrt(150 * squares - total * total) / 150 AS baseline_sd,
       (request_count - baseline_mean) / greatest(baseline_sd, 1) AS score
FROM (
    SELECT *, coalesce(sum(request_count) OVER baseline, 0) AS total,
           coalesce(sum(request_count * request_count) OVER baseline, 0) AS squares
    FROM window_counts
    WINDOW baseline AS (ORDER BY epoch(window_start) RANGE BETWEEN 308 PRECEDING AND 10 PRECEDING)
)
