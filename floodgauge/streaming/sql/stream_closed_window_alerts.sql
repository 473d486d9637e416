SELECT window_start, window_end, count(*) AS request_count
FROM windowed_messages
WHERE overdue_s < 30
  AND window_end <= (SELECT max(event_time) FROM counted_messages) - INTERVAL 30 SECOND
GROUP BY window_start, window_end
HAVING count(*) > 300
