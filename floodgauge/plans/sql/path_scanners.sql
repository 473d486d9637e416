SELECT ip, date_trunc('hour', event_time) AS hour_start,
       count(DISTINCT path) FILTER (status = 404) AS missing_paths,
       count(*) FILTER (status = 404) AS not_found_count,
       count(*) AS request_count
FROM counted_requests
WHERE ip IS NOT NULL
GROUP BY ip, hour_start
HAVING missing_paths >= 20
