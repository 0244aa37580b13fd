SELECT *, row_number() OVER (ORDER BY total_spent DESC, user_email) AS position
FROM (
    SELECT user_email,
           sum(order_count)::BIGINT AS total_orders,
           sum(total_spent)::DECIMAL(20, 2) AS total_spent,
           avg(avg_order_value) AS avg_order_value,
           sum(total_spent)::DOUBLE / sum(order_count) AS weighted_avg
    FROM ${user_daily}
    WHERE order_date >= DATE '2025-05-19'
    GROUP BY user_email)
QUALIFY position <= 20
