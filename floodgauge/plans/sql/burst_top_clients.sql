SELECT episode_start,
       row_number() OVER (PARTITION BY episode_start ORDER BY request_count DESC, ip)::INT
           AS client_rank,
       ip, request_count, request_share
FROM (
    SELECT episode_start, ip, count(*) AS request_count,
           count(*) / sum(count(*)) OVER (PARTITION BY episode_start) AS request_share
    FROM burst_requests
    GROUP BY episode_start, ip
)
WHERE ip IS NOT NULL
QUALIFY client_rank <= 5
