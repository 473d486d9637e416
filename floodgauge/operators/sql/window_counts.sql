-- The count of every non-empty window.
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, count(*) AS request_count
FROM windowed_requests
GROUP BY window_start
