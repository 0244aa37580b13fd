-- With the whole log in one batch, no row is late.
SELECT date_trunc('hour', order_date) AS order_hour, status, count(*) AS order_count
FROM order_log
WHERE event_type = 'CREATED'
GROUP BY 1, 2
