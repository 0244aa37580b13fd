SELECT date_trunc('hour', order_date) AS order_hour, status, count(*) AS order_count
FROM ${active_orders}
WHERE order_date >= TIMESTAMPTZ '2025-06-17 14:30:00Z'
GROUP BY 1, 2
ORDER BY 1, 2
