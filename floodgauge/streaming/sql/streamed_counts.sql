SELECT window_start, count(*) AS request_count FROM windowed_messages GROUP BY window_start
