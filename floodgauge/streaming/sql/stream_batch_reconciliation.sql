SELECT window_start, count(*) AS batch_count,
       count(*) FILTER (overdue_s < 30) AS current_count,
       count(*) FILTER (overdue_s < 5) AS initial_count,
       batch_count > 300 AND current_count <= 300 AS anomaly_lost
FROM windowed_messages
GROUP BY window_start
HAVING current_count <> batch_count OR initial_count <> batch_count
