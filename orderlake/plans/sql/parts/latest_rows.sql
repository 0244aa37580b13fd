-- The latest log row of every order key, tombstones included.
SELECT *
FROM order_log
QUALIFY row_number() OVER (
    PARTITION BY order_date, user_id, order_id
    ORDER BY version DESC, is_deleted DESC, created_at DESC, user_email DESC) = 1
