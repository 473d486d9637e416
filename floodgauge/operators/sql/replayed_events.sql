-- Every stored event twice, on a double-speed timeline from 2030 with a pause of one second.
WITH gaps AS (
    SELECT *, CASE WHEN isfinite(delta_t) AND delta_t > 0
        THEN round(delta_t::VARCHAR::DECIMAL(28, 16) * 500000)::BIGINT ELSE 0 END AS gap_us
    FROM request_events
), offsets AS (
    SELECT *, unnest([0, 1]) AS round_no,
           sum(gap_us) OVER (ORDER BY event_no) AS elapsed_us,
           sum(gap_us) OVER () + 1000000 AS period_us
    FROM gaps
)
SELECT * EXCLUDE (timestamp_iso),
       TIMESTAMP '2030-01-01' + to_microseconds((elapsed_us + round_no * period_us)::BIGINT)
           AS event_time,
       replace(strftime(event_time, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS timestamp_iso
FROM offsets
