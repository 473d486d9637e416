WITH matched AS (
    SELECT line_no, regexp_extract(
        raw_line,
        '^([^ ]+) [^ ]+ ([^ ]+) \[([^\]]*)\] "([^ ]+) (.*?) HTTP/([\d.]+)" (\d{3}) (-|\d{1,18})'
            || '( .*)?$',
        ['client', 'user_name', 'logged', 'method', 'url', 'version', 'status', 'size', 'tail']
    ) AS part
    FROM access_lines
), split AS (
    SELECT *,
           regexp_extract(
               part.logged,
               '^(\d\d?/[A-Za-z]{3}/\d{4}(?::\d\d?){3})(?: ([+-])(0\d|1[0-7])([0-5]\d))?$',
               ['wall', 'sign', 'hh', 'mm']
           ) AS clock,
           CASE WHEN regexp_matches(part.tail, '^ "[^"]*" "[^"]*"')
               THEN string_split(part.tail, '"') END AS quoted
    FROM matched
    WHERE part.client <> ''
)
SELECT line_no, part.client, nullif(part.user_name, '-') AS user_name,
       try_strptime(clock.wall, '%d/%b/%Y:%H:%M:%S') - to_minutes(coalesce(
           try_cast(clock.sign || clock.hh AS INT) * 60 + try_cast(clock.sign || clock.mm AS INT), 0
       )) AS event_time,
       part.method, part.url, part.version AS http_version,
       try_cast(part.status AS INT) AS status,
       try_cast(nullif(part.size, '-') AS BIGINT) AS size_bytes,
       nullif(quoted[2], '-') AS referrer,
       nullif(quoted[4], '-') AS agent
FROM split
