WITH later AS (
    SELECT delivery_no, max(event_time) FILTER (counted) AS newest
    FROM decoded_messages
    GROUP BY delivery_no
    ORDER BY delivery_no
    OFFSET 3
), cutoffs AS (
    SELECT delivery_no, max(newest) OVER (
        ORDER BY delivery_no ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING
    ) - INTERVAL 30 SECOND AS cutoff
    FROM later
)
SELECT window_start::VARCHAR AS window_start, window_end::VARCHAR AS window_end,
       count(*) AS request_count
FROM windowed_messages m
JOIN cutoffs USING (delivery_no)
WHERE cutoff IS NULL OR m.window_end > cutoff
GROUP BY ALL
