SELECT user_id, user_email, order_date::DATE AS order_date,
       count(*) AS order_count,
       sum(total_amount)::DECIMAL(20, 2) AS total_spent,
       sum(total_amount)::DOUBLE / count(*) AS avg_order_value
FROM ${active_orders}
GROUP BY 1, 2, 3
