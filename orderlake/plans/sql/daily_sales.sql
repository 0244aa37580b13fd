SELECT policy, order_date::DATE AS order_date,
       count(*) AS order_count,
       sum(total_amount)::DECIMAL(20, 2) AS total_revenue,
       sum(total_amount)::DOUBLE / count(*) AS avg_order_value,
       count(DISTINCT user_id) AS unique_customers
FROM (
    SELECT 'net' AS policy, * FROM ${net_orders}
    UNION ALL
    SELECT 'literal', * FROM ${active_orders} WHERE status NOT IN ('cancelled', 'refunded')
    UNION ALL
    SELECT 'paid', * FROM ${active_orders}
    WHERE status IN ('PAYMENT_CONFIRMED', 'PREPARING', 'SHIPPED', 'DELIVERED'))
GROUP BY 1, 2
