SELECT *, row_number() OVER (ORDER BY order_date DESC, status) AS position
FROM ${status_daily}
WHERE order_date >= DATE '2025-04-18'
