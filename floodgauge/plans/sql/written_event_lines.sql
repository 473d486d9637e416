SELECT to_json(request_events)::VARCHAR AS json_line FROM request_events
