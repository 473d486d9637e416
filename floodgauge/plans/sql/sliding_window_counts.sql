SELECT *, request_count > 300 AS is_anomaly FROM window_counts
