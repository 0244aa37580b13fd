SELECT 'all' AS metric, count(*) AS row_count FROM order_log
UNION ALL SELECT 'not_deleted', count(*) FROM order_log WHERE is_deleted = 0
UNION ALL SELECT 'deleted', count(*) FROM order_log WHERE is_deleted = 1
UNION ALL SELECT 'created_events', count(*) FROM order_log WHERE event_type = 'CREATED'
UNION ALL SELECT 'deleted_events', count(*) FROM order_log WHERE event_type = 'DELETED'
