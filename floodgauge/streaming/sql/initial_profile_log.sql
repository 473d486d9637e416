SELECT delivery_no, m.window_start::VARCHAR AS window_start, m.window_end::VARCHAR AS window_end,
       sum(count(*)) OVER (PARTITION BY m.window_start ORDER BY delivery_no)::BIGINT
           AS request_count
FROM windowed_messages m
WHERE overdue_s < 5
GROUP BY delivery_no, m.window_start, m.window_end
