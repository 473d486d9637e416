SELECT run_id, window_end, request_count FROM series_entries
