SELECT date_trunc('hour', order_date) AS order_hour,
       count(*) AS order_count,
       sum(total_amount)::DECIMAL(20, 2) AS total_revenue,
       sum(total_amount)::DOUBLE / count(*) AS avg_order_value
FROM ${net_orders}
GROUP BY 1
