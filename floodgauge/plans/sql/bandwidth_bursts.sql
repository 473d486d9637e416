SELECT window_start,
       sum(size)::BIGINT AS total_bytes,
       coalesce(sum(size) FILTER (NOT counted), 0)::BIGINT AS image_bytes,
       max(size) AS largest_bytes,
       count(*) AS line_count
FROM (
    SELECT *, CASE WHEN len(size_text) <= 12 THEN size_text::BIGINT ELSE 0 END AS size
    FROM windowed_lines
)
GROUP BY window_start
HAVING total_bytes > 5000000
