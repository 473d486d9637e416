-- Each counted message, once for each of its five windows. overdue_s is how far the deliveries
-- before the previous one had moved event time past the window's end: a watermark drops the
-- message from that window if this reaches its delay.
WITH marks AS (
    SELECT delivery_no,
           max(max(event_time) FILTER (counted)) OVER (
               ORDER BY delivery_no ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING
           ) AS mark
    FROM decoded_messages
    GROUP BY delivery_no
)
SELECT *,
       time_bucket(INTERVAL 2 SECOND, event_time) - to_seconds(back) AS window_start,
       window_start + INTERVAL 10 SECOND AS window_end,
       coalesce(epoch(mark - window_end), -1) AS overdue_s
FROM (SELECT *, unnest([0, 2, 4, 6, 8]) AS back FROM counted_messages)
JOIN marks USING (delivery_no)
