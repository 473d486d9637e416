SELECT log_file,
       count(*) AS lines_read,
       count(event_time) AS lines_valid,
       count(*) FILTER (NOT well_shaped) AS bad_shape,
       count(*) FILTER (well_shaped AND event_time IS NULL) AS bad_time,
       count(*) FILTER (event_time < previous) AS out_of_order,
       min(event_time) AS first_time,
       max(event_time) AS last_time
FROM (
    SELECT *, lag(event_time) OVER (PARTITION BY log_file, event_time IS NULL ORDER BY line_no)
        AS previous
    FROM inspected_lines
)
GROUP BY log_file
