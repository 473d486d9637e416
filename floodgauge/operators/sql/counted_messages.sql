-- The messages that detection counts.
SELECT * FROM decoded_messages WHERE counted AND event_time IS NOT NULL
