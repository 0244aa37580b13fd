WITH reported AS (
    SELECT 'daily_sales' AS report, order_count AS orders, total_revenue AS amount FROM ${net_daily}
    UNION ALL
    (SELECT 'hourly_sales', order_count, total_revenue FROM ${hourly_sales}
     ORDER BY order_hour DESC LIMIT 24)
    UNION ALL SELECT 'order_status', order_count, total_amount FROM ${status_daily}
    UNION ALL SELECT 'stats', total_orders, total_revenue FROM ${overall_stats})
SELECT report, count(orders) AS row_count, coalesce(sum(orders), 0)::BIGINT AS total_orders,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS total_amount
FROM (SELECT unnest(['daily_sales', 'hourly_sales', 'order_status', 'stats']) AS report)
LEFT JOIN reported USING (report)
GROUP BY report
