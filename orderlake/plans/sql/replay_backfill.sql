WITH sent AS (
    SELECT * FROM ${outbox_messages}
    WHERE NOT processed OR row_event_type IN ('OrderCreated', 'OrderDeleted')),
messages AS (SELECT * FROM sent WHERE topic = 'order.events'),
parsed AS ${events_of_messages},
appended AS (SELECT *, TIMESTAMPTZ '2025-06-18 14:30:00Z' AS created_at FROM ${records_of_events}),
grown_log AS (SELECT * FROM order_log UNION ALL BY NAME SELECT * FROM appended),
active AS ${active_of_grown_log}
SELECT 'pending' AS metric, count(*) AS n FROM sent
UNION ALL SELECT 'appended', count(*) FROM appended
UNION ALL SELECT 'rejected', count(*) FROM messages ANTI JOIN appended USING (message_id)
UNION ALL SELECT 'source_orders', count(*) FROM shop_orders
UNION ALL SELECT 'log_rows', count(*) FROM grown_log
UNION ALL SELECT 'not_deleted', count(*) FROM grown_log WHERE is_deleted = 0
UNION ALL SELECT 'deleted', count(*) FROM grown_log WHERE is_deleted = 1
UNION ALL SELECT 'created_events', count(*) FROM grown_log WHERE event_type = 'CREATED'
UNION ALL SELECT 'deleted_events', count(*) FROM grown_log WHERE event_type = 'DELETED'
UNION ALL SELECT 'log_orders', count(DISTINCT order_id) FROM grown_log
UNION ALL SELECT 'active_orders', count(*) FROM active
UNION ALL SELECT 'daily_rows', count(DISTINCT order_date::DATE) FROM active WHERE is_sale
UNION ALL SELECT 'hourly_rows', count(DISTINCT date_trunc('hour', order_date))
          FROM active WHERE is_sale
UNION ALL SELECT 'user_rows', count(DISTINCT (user_id, user_email, order_date::DATE)) FROM active
UNION ALL SELECT 'status_rows', count(DISTINCT (status, order_date::DATE)) FROM active
