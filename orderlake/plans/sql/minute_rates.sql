SELECT date_trunc('minute', order_date) AS order_minute, count(*) AS order_count,
       sum(total_amount)::DECIMAL(20, 2) AS revenue
FROM ${active_orders}
WHERE order_date >= TIMESTAMPTZ '2025-06-18 13:30:00Z'
GROUP BY 1
ORDER BY 1
