WITH RECURSIVE members AS (
    SELECT episode_start, ip
    FROM burst_requests
    LEFT JOIN address_blocks USING (ip)
    WHERE ip IS NOT NULL AND is_trusted IS NOT TRUE
    GROUP BY episode_start, ip
    HAVING count(*) >= 3
), links AS (
    SELECT DISTINCT one.episode_start AS origin, other.episode_start AS target
    FROM members one
    JOIN members other USING (ip)
), reachable AS (
    SELECT * FROM links
    UNION
    SELECT reachable.origin, links.target
    FROM reachable
    JOIN links ON links.origin = reachable.target
), grouped AS (
    SELECT ip, episode_start, min(target) AS root
    FROM members
    JOIN reachable ON origin = episode_start
    GROUP BY ip, episode_start
)
SELECT DISTINCT ip, min(ip) OVER same_group AS group_ip,
       count(DISTINCT ip) OVER same_group AS group_size,
       count(DISTINCT episode_start) OVER same_group AS group_episodes
FROM grouped
WINDOW same_group AS (PARTITION BY root)
