SELECT *, row_number() OVER (ORDER BY order_date DESC) AS position
FROM ${net_daily}
WHERE order_date BETWEEN DATE '2025-03-15' AND DATE '2025-05-18'
