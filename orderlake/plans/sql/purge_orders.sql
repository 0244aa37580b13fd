SELECT order_id, if(payment_count > 0, 'blocked', 'purged') AS outcome, payment_count,
       if(payment_count > 0, 0, line_count) AS items_removed
FROM (
    SELECT o.id AS order_id,
           (SELECT count(*) FROM payments p WHERE p.order_id = o.id) AS payment_count,
           (SELECT count(*) FROM order_items i WHERE i.order_id = o.id) AS line_count
    FROM shop_orders o
    WHERE deleted_at <= TIMESTAMPTZ '2025-06-11 14:30:00Z')
