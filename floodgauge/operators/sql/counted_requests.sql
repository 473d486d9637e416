-- The stored events that detection counts.
SELECT * FROM dated_events WHERE counted AND event_time IS NOT NULL
