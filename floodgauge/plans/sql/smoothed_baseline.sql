-- A count that is 1,000 minutes old has faded by a factor of more than 1e45.
WITH busy AS (
    SELECT *, minute_start = min(minute_start) OVER () AS is_first
    FROM minute_counts
    WHERE request_count > 0
), levels AS (
    SELECT this.minute_start, this.request_count,
           CASE WHEN this.is_first THEN this.request_count ELSE sum(
               earlier.request_count * CASE WHEN earlier.is_first THEN 1 ELSE 0.1 END
                   * pow(0.9, date_diff('minute', earlier.minute_start, this.minute_start) - 1)
           ) END AS smoothed
    FROM busy this
    LEFT JOIN busy earlier ON earlier.minute_start < this.minute_start
        AND earlier.minute_start >= this.minute_start - INTERVAL 1000 MINUTE
    GROUP BY this.minute_start, this.request_count, this.is_first
)
SELECT minute_start, request_count,
       CASE WHEN smoothed >= 1e-9 THEN smoothed ELSE 0 END AS expected_count,
       request_count / greatest(expected_count, 1) AS surge_ratio
FROM levels
