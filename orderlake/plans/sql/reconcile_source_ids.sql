SELECT coalesce(o.id, l.order_id) AS order_id,
       CASE WHEN o.id IS NULL THEN 'missing_in_source'
            WHEN l.order_id IS NULL AND o.deleted_at <= TIMESTAMPTZ '2025-06-11 14:30:00Z' THEN NULL
            WHEN l.order_id IS NULL THEN 'missing_in_log'
            WHEN o.deleted_at IS NOT NULL AND l.is_active THEN 'delete_not_applied'
            WHEN o.deleted_at IS NULL AND NOT l.is_active THEN 'deleted_only_in_log'
       END AS finding,
       coalesce(l.n, 0) AS log_rows
FROM shop_orders o
FULL JOIN (
    SELECT order_id, count(*) AS n, order_id IN (SELECT order_id FROM ${active_orders}) AS is_active
    FROM order_log GROUP BY order_id) l ON l.order_id = o.id
WHERE finding IS NOT NULL
