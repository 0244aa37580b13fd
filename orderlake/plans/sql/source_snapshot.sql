WITH counts AS (
    SELECT 'shop_users' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM shop_users
    UNION ALL BY NAME
    SELECT 'products' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM products
    UNION ALL BY NAME
    SELECT 'inventory' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM inventory
    UNION ALL BY NAME
    SELECT 'shop_orders' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM shop_orders
    UNION ALL BY NAME
    SELECT 'order_items' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM order_items
    UNION ALL BY NAME
    SELECT 'payments' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM payments
    UNION ALL BY NAME
    SELECT 'outbox' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM outbox)
SELECT table_name, column_name, row_count, row_count - filled AS null_count
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, row_count))
      INTO NAME column_name VALUE filled)
