SELECT date_trunc('month', order_date)::DATE AS month_start,
       sum(total_amount)::DECIMAL(20, 2) AS revenue, count(*) AS order_count
FROM ${net_orders}
WHERE order_date::DATE >= DATE '2025-04-18'
GROUP BY 1
ORDER BY 1
