SELECT * FROM request_events
