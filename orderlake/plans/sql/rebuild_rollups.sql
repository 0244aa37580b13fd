SELECT rollup_name, count(order_count) AS row_count,
       coalesce(sum(order_count), 0)::BIGINT AS total_orders,
       coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS total_revenue,
       total_orders AS expected_orders, total_revenue AS expected_revenue
FROM (SELECT unnest(['daily', 'hourly', 'user', 'status']) AS rollup_name)
LEFT JOIN ${stream_rollups} USING (rollup_name)
GROUP BY rollup_name
