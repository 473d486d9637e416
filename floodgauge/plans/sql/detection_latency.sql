SELECT window_start,
       list(event_time ORDER BY event_time)[301] AS crossed_at,
       list(arrived_at ORDER BY arrived_at)[301] AS known_at,
       epoch_us(time_bucket(INTERVAL 5 SECOND, known_at) + INTERVAL 5 SECOND) - epoch_us(crossed_at)
           AS stream_delay_us,
       epoch_us(date_trunc('hour', known_at) + INTERVAL 1 HOUR) - epoch_us(crossed_at)
           AS batch_delay_us
FROM windowed_messages
GROUP BY window_start
HAVING count(*) > 300
