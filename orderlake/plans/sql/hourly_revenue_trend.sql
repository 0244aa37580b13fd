SELECT order_hour, total_revenue AS revenue
FROM ${hourly_sales}
WHERE order_hour >= TIMESTAMPTZ '2025-06-17 14:30:00Z'
ORDER BY order_hour
