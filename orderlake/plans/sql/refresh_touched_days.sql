WITH appended AS ${stream_record_load},
grown_log AS (SELECT * FROM order_log UNION ALL BY NAME SELECT * FROM appended)
SELECT order_date, coalesce(order_count, 0) AS order_count,
       coalesce(total_revenue, 0)::DECIMAL(20, 2) AS total_revenue, avg_order_value,
       coalesce(unique_customers, 0) AS unique_customers
FROM (SELECT DISTINCT order_date::DATE AS order_date FROM appended)
LEFT JOIN ${daily_of_grown_log} USING (order_date)
