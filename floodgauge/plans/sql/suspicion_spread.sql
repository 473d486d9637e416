WITH RECURSIVE verdicts AS (
    SELECT ip, last(hostile ORDER BY labelled_at, hostile) AS verdict
    FROM address_labels
    WHERE hostile IN (0, 1)
    GROUP BY ip
), links AS (
    SELECT DISTINCT ip, path, coalesce(verdict, 0) AS known
    FROM counted_requests
    LEFT JOIN verdicts USING (ip)
    WHERE ip IS NOT NULL
), scores AS (
    SELECT DISTINCT 0 AS step, ip, known, known::DOUBLE AS score FROM links
    UNION ALL
    SELECT step + 1, ip, known, 0.15 * known + 0.85 * avg(path_score)
    FROM (
        SELECT step, path, avg(score) AS path_score FROM scores JOIN links USING (ip) GROUP BY ALL
    )
    JOIN links USING (path)
    WHERE step < 10
    GROUP BY step, ip, known
)
SELECT ip, known = 1 AS known_hostile, score FROM scores WHERE step = 10
