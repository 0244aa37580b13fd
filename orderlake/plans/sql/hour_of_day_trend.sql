SELECT hour(order_hour)::INTEGER AS hour_of_day, sum(order_count)::BIGINT AS order_count,
       sum(total_revenue)::DECIMAL(20, 2) AS revenue
FROM ${hourly_sales}
WHERE order_hour >= TIMESTAMPTZ '2025-06-17 14:30:00Z'
GROUP BY 1
ORDER BY 1
