SELECT window_start::VARCHAR AS window_start, window_end::VARCHAR AS window_end, request_count
FROM window_counts
