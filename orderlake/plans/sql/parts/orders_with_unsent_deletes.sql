SELECT *, (SELECT count(*) FROM outbox
           WHERE aggregate_id = o.id AND event_type = 'OrderDeleted' AND NOT processed) AS unsent
FROM shop_orders o
