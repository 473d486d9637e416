WITH typed AS (
    SELECT *,
           '^\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?$' AS readable,
           try_cast(regexp_extract(window_start, readable) AS TIMESTAMP) AS starts,
           try_cast(regexp_extract(window_end, readable) AS TIMESTAMP) AS ends,
           try_cast(regexp_extract(hits, '^(-?\d{1,15})(\.\d+)?$', 1) AS BIGINT) AS total
    FROM window_metrics
), falling AS (
    SELECT run_id
    FROM typed
    WHERE ends IS NOT NULL AND total IS NOT NULL
    GROUP BY run_id, ends, batch_id
    QUALIFY max(total) < max(max(total)) OVER (PARTITION BY run_id, ends ORDER BY batch_id)
)
SELECT run_id,
       count(*) AS log_rows,
       count(*) - count(DISTINCT (batch_id, window_start, window_end, hits)) AS repeated_rows,
       count(*) - count(ends) AS bad_end,
       count(*) - count(total) AS bad_hits,
       count(ends) FILTER (starts + INTERVAL 10 SECOND IS DISTINCT FROM ends) AS bad_width,
       (SELECT count(*) FROM falling WHERE falling.run_id = typed.run_id) AS falling_versions
FROM typed
GROUP BY run_id
