-- The log rows that the delete requests lead to, as far as they decide which orders are active.
SELECT o.id AS order_id, o.user_id, date_trunc('second', o.created_at) AS order_date, d.version,
       1 AS is_deleted, 0 AS message_id
FROM ${order_soft_delete} d JOIN shop_orders o ON o.id = d.order_id
WHERE d.outcome = 'deleted' AND o.status IS NOT NULL AND o.created_at IS NOT NULL
