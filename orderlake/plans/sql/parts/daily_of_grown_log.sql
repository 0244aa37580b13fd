SELECT order_date::DATE AS order_date,
       count(*) AS order_count,
       sum(total_amount)::DECIMAL(20, 2) AS total_revenue,
       sum(total_amount)::DOUBLE / count(*) AS avg_order_value,
       count(DISTINCT user_id) AS unique_customers
FROM ${active_of_grown_log}
WHERE is_sale
GROUP BY 1
