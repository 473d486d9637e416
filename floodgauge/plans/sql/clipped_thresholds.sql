WITH RECURSIVE passes AS (
    SELECT hour(window_start)::INT AS hour_of_day, count(*) AS window_count, 0 AS rounds,
           list(request_count) AS kept
    FROM window_counts
    GROUP BY hour_of_day
    UNION ALL
    SELECT hour_of_day, window_count, rounds + 1, list_filter(kept, lambda n: n <= bound)
    FROM (SELECT *, list_avg(kept) + 4 * list_stddev_pop(kept) AS bound FROM passes)
    WHERE list_max(kept) > bound
)
SELECT hour_of_day, window_count, len(kept) AS kept_windows, rounds, list_avg(kept) AS mean_count,
       mean_count + 4 * list_stddev_pop(kept) AS threshold
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY hour_of_day)
