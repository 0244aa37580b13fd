SELECT coalesce(sum(total_revenue), 0)::DECIMAL(20, 2) AS revenue,
       coalesce(sum(order_count), 0)::BIGINT AS order_count,
       avg(avg_order_value) AS aov,
       sum(total_revenue)::DOUBLE / sum(order_count) AS weighted_aov,
       coalesce(sum(unique_customers), 0)::BIGINT AS customers,
       (SELECT count(DISTINCT user_id) FROM ${net_orders}
        WHERE order_date::DATE >= DATE '2025-05-19') AS distinct_customers
FROM ${net_daily}
WHERE order_date >= DATE '2025-05-19'
