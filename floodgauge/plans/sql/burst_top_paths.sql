WITH usual AS (
    SELECT path, count(*) / sum(count(*)) OVER () AS usual_share
    FROM counted_requests
    ANTI JOIN burst_requests USING (event_no)
    GROUP BY path
), ranked AS (
    SELECT episode_start,
           row_number() OVER (PARTITION BY episode_start ORDER BY count(*) DESC, path)::INT
               AS path_rank,
           path, count(*) AS request_count,
           count(*) / sum(count(*)) OVER (PARTITION BY episode_start) AS request_share
    FROM burst_requests
    GROUP BY episode_start, path
)
SELECT ranked.*, coalesce(usual_share, 0) AS usual_share
FROM ranked
LEFT JOIN usual USING (path)
WHERE path_rank <= 3
