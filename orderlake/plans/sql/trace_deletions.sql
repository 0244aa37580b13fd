SELECT order_id,
       CASE WHEN tombstones > 0 AND order_id IN (SELECT order_id FROM ${active_orders})
                THEN 'still_active'
            WHEN tombstones > 0 THEN 'applied'
            WHEN unsent > 0 THEN 'outbox_pending'
            WHEN order_id NOT IN (SELECT order_id FROM order_log)
                AND deleted_at <= TIMESTAMPTZ '2025-06-11 14:30:00Z' THEN 'expired'
            WHEN delete_events > 0 THEN 'sent'
            ELSE 'no_event' END AS stage,
       delete_events, tombstones,
       (epoch(date_trunc('second', loaded_at))
        - epoch(date_trunc('second', deleted_at)))::BIGINT AS seconds_to_log
FROM (
    SELECT id AS order_id, deleted_at, unsent,
           (SELECT count(*) FROM outbox
            WHERE aggregate_id = o.id AND event_type = 'OrderDeleted') AS delete_events,
           (SELECT count(*) FROM order_log l
            WHERE l.order_id = o.id AND is_deleted = 1) AS tombstones,
           (SELECT min(l.created_at) FROM order_log l
            WHERE l.order_id = o.id AND is_deleted = 1) AS loaded_at
    FROM ${orders_with_unsent_deletes} o
    WHERE deleted_at IS NOT NULL)
