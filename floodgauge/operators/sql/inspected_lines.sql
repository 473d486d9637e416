-- Every log line with the fields of its leftmost match, and its wall-clock time if that is real.
WITH matched AS (
    SELECT *, regexp_extract(
        raw_line,
        '(\d+\.\d+\.\d+\.\d+) - - \[(.*?)\] "([\pL\pN_]+) (.*?) HTTP/1\.\d+" (\d+) (\d+)',
        ['ip', 'original_time', 'method', 'url', 'status', 'size_text']
    ) AS part
    FROM access_lines
)
SELECT line_no, log_file, raw_line,
       part.ip <> '' AS well_shaped,
       part.ip, part.original_time, part.method, part.url, part.size_text,
       try_cast(part.status AS INT) AS status,
       part.url NOT LIKE '%.png' AND part.url NOT LIKE '%.jpg' AS counted,
       try_strptime(
           regexp_extract(part.original_time, '^(\d\d?/[A-Za-z]{3}/\d{4}(:\d\d?){3})( |$)', 1),
           '%d/%b/%Y:%H:%M:%S'
       ) AS event_time
FROM matched
