SELECT line_no, original_time, event_time FROM log_events
