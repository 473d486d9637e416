SELECT window_start::VARCHAR AS window_start, window_end::VARCHAR AS window_end,
       request_count AS hits, 0::BIGINT AS batch_id
FROM window_counts
