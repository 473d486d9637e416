SELECT minute_start, request_count, usual_count,
       median(abs(request_count - usual_count)) OVER (PARTITION BY hour(minute_start)) AS spread,
       CASE WHEN request_count > usual_count THEN 'high' ELSE 'low' END AS direction
FROM (
    SELECT *, median(request_count) OVER (PARTITION BY hour(minute_start)) AS usual_count
    FROM minute_counts
)
QUALIFY abs(request_count - usual_count) > 6 * greatest(spread, 5)
