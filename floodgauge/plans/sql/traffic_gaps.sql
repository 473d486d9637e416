SELECT lag(event_time) OVER (ORDER BY event_time) AS gap_start, event_time AS gap_end,
       epoch_us(gap_end) - epoch_us(gap_start) AS gap_us
FROM dated_events
QUALIFY gap_us > 300000000
