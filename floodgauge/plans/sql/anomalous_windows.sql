SELECT * FROM window_counts WHERE request_count > 300
