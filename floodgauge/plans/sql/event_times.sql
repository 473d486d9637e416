SELECT event_no, timestamp_iso, event_time FROM dated_events
