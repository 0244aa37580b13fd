SELECT order_log.*
FROM order_log
ANTI JOIN (
    SELECT * FROM ${latest_rows}
    WHERE is_deleted = 1 AND deleted_at <= TIMESTAMPTZ '2025-06-11 14:30:00Z')
USING (order_date, user_id, order_id)
