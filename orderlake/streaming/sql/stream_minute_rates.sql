SELECT date_trunc('minute', order_date) AS order_minute, count(*) AS order_count,
       sum(total_amount)::DECIMAL(20, 2) AS revenue
FROM order_log
WHERE event_type = 'CREATED'
GROUP BY 1
