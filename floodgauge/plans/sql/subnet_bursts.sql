WITH senders AS (
    SELECT window_start, try_cast(string_split(ip, '.') AS INT[]) AS octets, count(*) AS sent
    FROM windowed_requests
    WHERE regexp_full_match(ip, '\d{1,3}(\.\d{1,3}){3}')
    GROUP BY ALL
)
SELECT array_to_string(octets[1:3], '.') || '.0/24' AS subnet, window_start,
       sum(sent)::BIGINT AS request_count, count(*) AS client_count, max(sent) AS top_client_count
FROM senders
WHERE list_max(octets) <= 255
GROUP BY subnet, window_start
HAVING request_count > 100 AND client_count >= 5
