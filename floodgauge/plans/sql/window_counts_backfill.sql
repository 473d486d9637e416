SELECT window_start, count(*) AS request_count, count(DISTINCT log_file) AS file_count
FROM windowed_lines
WHERE counted
GROUP BY window_start
