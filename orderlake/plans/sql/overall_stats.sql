SELECT count(*) AS total_orders,
       coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS total_revenue,
       sum(total_amount)::DOUBLE / count(*) AS avg_order_value,
       count(DISTINCT user_id) AS unique_customers
FROM ${active_orders}
