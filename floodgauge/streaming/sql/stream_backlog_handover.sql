WITH deliveries AS (
    SELECT delivery_no, row_number() OVER (ORDER BY delivery_no) <= 3 AS is_backlog
    FROM topic_messages
    GROUP BY delivery_no
)
SELECT window_start,
       count(*) FILTER (is_backlog) AS backlog_count,
       count(*) FILTER (NOT is_backlog) AS live_count,
       count(*) AS request_count,
       count(*) > 300 AS is_anomaly
FROM windowed_messages
JOIN deliveries USING (delivery_no)
GROUP BY window_start
