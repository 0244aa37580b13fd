SELECT 'shop_users' AS table_name, id AS row_id, 'duplicate_email' AS rule FROM shop_users
QUALIFY count(*) OVER (PARTITION BY lower(strip_accents(email))) > 1
UNION ALL SELECT 'inventory', product_id, 'duplicate_id' FROM inventory
QUALIFY count(*) OVER (PARTITION BY id) > 1
UNION ALL SELECT 'inventory', product_id, 'unknown_product' FROM inventory
WHERE product_id NOT IN (SELECT id FROM products)
UNION ALL SELECT 'inventory', product_id, 'bad_quantity' FROM inventory WHERE quantity < 0
UNION ALL SELECT 'inventory', product_id, 'bad_reserved' FROM inventory WHERE reserved < 0
UNION ALL SELECT 'shop_orders', id, 'unknown_user' FROM shop_orders
WHERE user_id NOT IN (SELECT id FROM shop_users)
UNION ALL SELECT 'shop_orders', id, 'bad_status' FROM shop_orders
WHERE status NOT IN ('PENDING', 'PAYMENT_PROCESSING', 'PAYMENT_CONFIRMED', 'PREPARING',
                     'SHIPPED', 'DELIVERED', 'CANCELLED', 'REFUNDED')
UNION ALL SELECT 'shop_orders', id, 'null_address' FROM shop_orders WHERE shipping_address IS NULL
UNION ALL SELECT 'order_items', id::VARCHAR, 'unknown_order' FROM order_items
WHERE order_id NOT IN (SELECT id FROM shop_orders)
UNION ALL SELECT 'order_items', id::VARCHAR, 'unknown_product' FROM order_items
WHERE product_id NOT IN (SELECT id FROM products)
UNION ALL SELECT 'order_items', id::VARCHAR, 'bad_quantity' FROM order_items WHERE quantity <= 0
UNION ALL SELECT 'payments', id, 'unknown_order' FROM payments
WHERE order_id NOT IN (SELECT id FROM shop_orders)
UNION ALL SELECT 'payments', id, 'bad_status' FROM payments
WHERE status NOT IN ('PENDING', 'PROCESSING', 'COMPLETED', 'FAILED', 'REFUNDED')
UNION ALL SELECT 'payments', id, 'bad_method' FROM payments
WHERE method NOT IN ('CREDIT_CARD', 'DEBIT_CARD', 'BANK_TRANSFER', 'PAYPAL', 'CASH')
