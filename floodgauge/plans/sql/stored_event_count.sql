SELECT count(*) AS input_records FROM request_events
