SELECT episode_start, coalesce(owner_name, '(unknown)') AS owner_name,
       count(*) AS request_count, count(DISTINCT ip) AS client_count
FROM burst_requests
LEFT JOIN address_blocks USING (ip)
GROUP BY ALL
