WITH clients AS (
    SELECT episode_start, ip, count(*) / sum(count(*)) OVER (PARTITION BY episode_start) AS part
    FROM burst_requests
    WHERE ip IS NOT NULL
    GROUP BY episode_start, ip
), debuts AS (
    SELECT ip, min(event_time) AS first_seen FROM counted_requests GROUP BY ip
)
SELECT episode_start, count(ip) AS client_count,
       count(ip) FILTER (first_seen >= episode_start) AS new_clients,
       max(part) AS top_client_share, sum(-part * log2(part)) AS entropy_bits
FROM episodes
LEFT JOIN (SELECT * FROM clients JOIN debuts USING (ip)) USING (episode_start)
GROUP BY episode_start
