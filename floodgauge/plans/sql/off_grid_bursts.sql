WITH rates AS (
    SELECT event_time, sum(count(*)) OVER (
        ORDER BY epoch_us(event_time) RANGE BETWEEN 9999999 PRECEDING AND CURRENT ROW
    )::BIGINT AS trailing_count
    FROM counted_requests
    GROUP BY event_time
)
SELECT event_time, trailing_count, max(request_count) AS grid_peak, grid_peak <= 300 AS missed
FROM rates
JOIN window_counts
    ON window_start <= event_time AND window_end > event_time - INTERVAL 10 SECOND
WHERE trailing_count > 300
GROUP BY event_time, trailing_count
