-- The active orders of `grown_log`, which the enclosing statement defines.
SELECT *, upper(status) NOT IN ('CANCELLED', 'REFUNDED') AS is_sale
FROM grown_log
QUALIFY is_deleted = 0 AND row_number() OVER (
    PARTITION BY order_date, user_id, order_id
    ORDER BY version DESC, is_deleted DESC, created_at DESC, user_email DESC,
             message_id DESC NULLS LAST) = 1
