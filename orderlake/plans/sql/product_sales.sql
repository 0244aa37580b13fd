SELECT i.id AS item_id, a.user_id, a.order_date AS ordered_at, a.order_date::DATE AS order_date,
       i.product_id, p.name AS product_name, i.quantity, i.price,
       (i.price::DECIMAL(20, 2) * i.quantity)::DECIMAL(20, 2) AS revenue
FROM ${active_orders} a
JOIN order_items i ON i.order_id = a.order_id
JOIN products p ON p.id = i.product_id
