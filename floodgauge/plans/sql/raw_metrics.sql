SELECT * FROM window_metrics
