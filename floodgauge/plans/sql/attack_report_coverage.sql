SELECT report_id, kind, coalesce(max(request_count), 0) AS peak_count,
       peak_count > 300 AS detected,
       min(window_end) FILTER (request_count > 300) AS first_alert_end,
       epoch_us(first_alert_end) - epoch_us(started_at) AS delay_us
FROM attack_reports
LEFT JOIN window_counts ON window_start <= ended_at AND window_end > started_at
WHERE ended_at >= started_at
GROUP BY report_id, kind, started_at
