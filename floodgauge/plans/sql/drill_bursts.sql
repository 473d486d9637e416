SELECT replace(strftime(started_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS timestamp_iso,
       '192.168.1.100' AS ip, 'Attack_Injection' AS original_time, 'POST' AS method,
       '/api/login' AS url, 401 AS status, 0::DOUBLE AS delta_t
FROM (SELECT started_at, unnest(range(500)) FROM attack_reports)
