WITH recent AS (
    SELECT * FROM ${active_orders} WHERE order_date >= TIMESTAMPTZ '2025-06-17 14:30:00Z')
SELECT 'payment_method' AS dimension, payment_method AS label, count(*) AS order_count
FROM recent GROUP BY payment_method
UNION ALL
SELECT 'payment_status', payment_status, count(*) FROM recent GROUP BY payment_status
