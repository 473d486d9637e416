SELECT event_no, round_no, timestamp_iso FROM replayed_events
