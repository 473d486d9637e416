SELECT success.partition_no, success.offset_no, ip, url, success.event_time AS success_at,
       count(*) AS failure_count
FROM decoded_messages success
JOIN decoded_messages failure USING (ip, url, method)
WHERE method = 'POST' AND success.status = 200 AND failure.status = 401
  AND failure.event_time BETWEEN success.event_time - INTERVAL 300 SECOND AND success.event_time
GROUP BY ALL
HAVING count(*) >= 5
