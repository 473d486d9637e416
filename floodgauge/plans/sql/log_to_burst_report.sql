SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, count(*) AS request_count,
       (SELECT count(*) FROM inspected_lines) AS lines_read,
       (SELECT count(event_time) FROM inspected_lines) AS lines_valid
FROM windowed_lines
WHERE counted
GROUP BY window_start
HAVING count(*) > 300
