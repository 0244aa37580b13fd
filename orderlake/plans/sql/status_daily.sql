SELECT order_date::DATE AS order_date, status,
       count(*) AS order_count, sum(total_amount)::DECIMAL(20, 2) AS total_amount
FROM ${active_orders}
GROUP BY 1, 2
