SELECT window_start, count(*) AS request_count, count(*) FILTER (is_trusted) AS trusted_count,
       request_count - trusted_count > 300 AS still_anomalous
FROM windowed_requests
LEFT JOIN address_blocks USING (ip)
GROUP BY window_start
HAVING request_count > 300
