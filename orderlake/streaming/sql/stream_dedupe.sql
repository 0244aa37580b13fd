-- With the whole log in one batch, each event's earliest load is the one kept.
SELECT *
FROM order_log
QUALIFY row_number() OVER (
    PARTITION BY order_id, version, event_type
    ORDER BY created_at, user_email, order_date, user_id, is_deleted) = 1
