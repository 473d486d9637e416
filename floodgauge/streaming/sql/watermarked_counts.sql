SELECT window_start, count(*) AS request_count
FROM windowed_messages
WHERE overdue_s < 30
GROUP BY window_start
