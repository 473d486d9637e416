SELECT ip, window_start, count(*) AS request_count,
       any_value(window_counts.request_count) AS window_total, window_total > 300 AS site_anomaly
FROM windowed_requests
JOIN window_counts USING (window_start)
WHERE ip IS NOT NULL
GROUP BY ip, window_start
HAVING count(*) > 50
