SELECT line_no, event_no, event_time, delta_t FROM log_events
