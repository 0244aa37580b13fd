SELECT row_number() OVER (ORDER BY order_date DESC, order_id, user_id) AS position,
       order_id, user_email, order_date, total_amount, items_count, status,
       payment_method, payment_status
FROM ${active_orders}
WHERE order_date >= TIMESTAMPTZ '2025-06-18 13:30:00Z'
QUALIFY position <= 50
