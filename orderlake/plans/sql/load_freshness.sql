SELECT count(*) AS row_count, max(created_at) AS last_loaded_at,
       (epoch(TIMESTAMPTZ '2025-06-18 14:30:00Z')
        - epoch(date_trunc('second', max(created_at))))::BIGINT AS seconds_behind
FROM order_log
