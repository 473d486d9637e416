SELECT window_start::VARCHAR AS window_start, window_end::VARCHAR AS window_end,
       count(*) AS request_count, count(DISTINCT delivery_no) AS versions
FROM windowed_messages
WHERE overdue_s < 30
GROUP BY ALL
