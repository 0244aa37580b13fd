SELECT order_date, total_revenue AS revenue, order_count
FROM ${net_daily}
WHERE order_date >= DATE '2025-05-19'
ORDER BY order_date
