SELECT id AS order_id,
       CASE WHEN id IN (SELECT key FROM topic_messages WHERE topic = 'orders_analytics')
                THEN 'record_topic'
            WHEN id IN (SELECT key FROM topic_messages WHERE topic = 'order.events')
                THEN 'event_topic'
            WHEN id IN (SELECT aggregate_id FROM outbox WHERE NOT processed) THEN 'outbox_pending'
            WHEN id IN (SELECT aggregate_id FROM outbox) THEN 'lost'
            ELSE 'no_event' END AS stage,
       (SELECT count(*) FROM outbox WHERE aggregate_id = o.id) AS outbox_rows,
       (SELECT count(*) FROM topic_messages
        WHERE key = o.id AND topic IN ('orders_analytics', 'order.events')) AS message_count
FROM shop_orders o
WHERE id NOT IN (SELECT order_id FROM order_log)
