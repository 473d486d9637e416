WITH ranked AS (
    SELECT episode_start, ip, row_number() OVER by_size AS place,
           sum(count(*)) OVER by_size AS requests_blocked
    FROM burst_requests
    WHERE ip IS NOT NULL
    GROUP BY episode_start, ip
    WINDOW by_size AS (PARTITION BY episode_start ORDER BY count(*) DESC, ip)
), senders AS (
    SELECT episode_start, window_start, place, count(*) AS sent
    FROM windowed_requests
    JOIN episodes
        ON window_start >= episode_start AND window_start + INTERVAL 10 SECOND <= episode_end
    LEFT JOIN ranked USING (episode_start, ip)
    GROUP BY ALL
), efforts AS (
    SELECT episode_start, place AS clients_blocked, requests_blocked FROM ranked
    UNION ALL SELECT episode_start, 0, 0 FROM episodes
), remaining AS (
    SELECT episode_start, clients_blocked, requests_blocked, window_start,
           sum(CASE WHEN place <= clients_blocked THEN 0 ELSE sent END) AS requests
    FROM efforts
    JOIN senders USING (episode_start)
    GROUP BY ALL
)
SELECT episode_start, clients_blocked, requests_blocked::BIGINT AS requests_blocked,
       max(requests)::BIGINT AS peak_after
FROM remaining
GROUP BY episode_start, clients_blocked, requests_blocked
QUALIFY row_number() OVER (
    PARTITION BY episode_start
    ORDER BY CASE WHEN peak_after <= 300 THEN clients_blocked END NULLS LAST, clients_blocked DESC
) = 1
