SELECT * FROM window_counts ORDER BY window_start LIMIT 20
