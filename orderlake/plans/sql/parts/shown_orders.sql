SELECT id, id AS order_id, user_id, total_amount, status,
       nullif(shipping_address, '') AS shipping_address, created_at, updated_at
FROM shop_orders
