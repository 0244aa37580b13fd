SELECT *, source_orders - log_orders AS difference, source_orders = log_orders AS in_sync
FROM (
    SELECT 'all' AS scope, (SELECT count(*) FROM shop_orders) AS source_orders,
           (SELECT count(DISTINCT order_id) FROM order_log) AS log_orders
    UNION ALL
    SELECT 'today', (SELECT count(*) FROM shop_orders WHERE created_at::DATE = DATE '2025-06-18'),
           (SELECT count(DISTINCT order_id) FROM order_log
            WHERE order_date::DATE = DATE '2025-06-18')
    UNION ALL
    SELECT 'active', (SELECT count(*) FROM shop_orders WHERE deleted_at IS NULL),
           (SELECT count(*) FROM ${active_orders}))
