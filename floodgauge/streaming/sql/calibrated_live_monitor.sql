WITH counts AS (
    SELECT request_count AS value FROM window_counts
    QUALIFY 100 * count(*) OVER (ORDER BY value) >= 99 * count(*) OVER ()
), delays AS (
    SELECT greatest(ceil((epoch_us(arrived_at) - epoch_us(event_time)) / 1e6), 0)::BIGINT AS value
    FROM counted_messages
    QUALIFY 100 * count(*) OVER (ORDER BY value) >= 99 * count(*) OVER ()
), streamed AS (
    SELECT window_start,
           (SELECT coalesce(min(value), 300) FROM counts) AS threshold,
           (SELECT coalesce(min(value), 30) FROM delays) AS delay_s,
           overdue_s
    FROM windowed_messages
)
SELECT window_start,
       count(*) AS request_count,
       max(count(*)) OVER (ORDER BY window_start ROWS 4 PRECEDING) AS recent_peak,
       CASE WHEN recent_peak > threshold THEN 'alert' ELSE 'ok' END AS state,
       threshold,
       delay_s
FROM streamed
WHERE overdue_s < delay_s
GROUP BY window_start, threshold, delay_s
