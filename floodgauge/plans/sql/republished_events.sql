SELECT * EXCLUDE (event_no) FROM request_events
