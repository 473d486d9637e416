SELECT window_start, count(*) AS request_count,
       count(*) FILTER (status BETWEEN 500 AND 599) AS error_count,
       error_count / request_count AS error_share,
       count(DISTINCT ip) FILTER (status BETWEEN 500 AND 599) AS affected_clients
FROM windowed_requests
GROUP BY window_start
HAVING request_count >= 20 AND 5 * error_count > request_count
