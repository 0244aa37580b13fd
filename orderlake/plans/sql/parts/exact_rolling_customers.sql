SELECT day AS order_date, count(*) AS order_count, sum(total_amount)::DECIMAL(20, 2) AS revenue,
       count(DISTINCT user_id) AS distinct_customers
FROM (SELECT DISTINCT order_date::DATE AS day FROM ${net_orders})
JOIN ${net_orders} ON order_date::DATE BETWEEN day - 30 AND day
GROUP BY day
