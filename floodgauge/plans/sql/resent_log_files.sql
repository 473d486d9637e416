SELECT log_file, len(content) AS line_count,
       min(log_file) OVER (PARTITION BY content) AS original_file,
       original_file <> log_file AS is_copy
FROM (SELECT log_file, list(raw_line ORDER BY line_no) AS content FROM access_lines GROUP BY ALL)
