-- The analytics record of each usable row of `parsed`.
SELECT e.message_id, e.order_id, e.user_id, coalesce(u.email, 'UNKNOWN') AS user_email,
       date_trunc('second', e.event_time) AS order_date, e.total_amount, e.items_count, e.status,
       'UNKNOWN' AS payment_method, 'PENDING' AS payment_status, epoch_ms(e.event_time) AS version,
       'CREATED' AS event_type, NULL::TIMESTAMPTZ AS deleted_at, 0 AS is_deleted
FROM parsed e LEFT JOIN shop_users u ON u.id = e.user_id
WHERE e.kind = 'created'
UNION ALL
SELECT e.message_id, o.id, o.user_id, coalesce(u.email, 'UNKNOWN'),
       date_trunc('second', o.created_at), o.total_amount,
       (SELECT count(*) FROM order_items i WHERE i.order_id = o.id), o.status,
       'UNKNOWN', 'UNKNOWN', e.version,
       'DELETED', date_trunc('second', e.event_time), 1
FROM parsed e JOIN shop_orders o ON o.id = e.order_id LEFT JOIN shop_users u ON u.id = o.user_id
WHERE e.kind = 'deleted' AND o.status IS NOT NULL AND o.created_at IS NOT NULL
