SELECT (year(order_date) * 100 + month(order_date))::INTEGER AS order_month,
       count(*) AS row_count, count(DISTINCT order_id) AS order_ids,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM order_log
WHERE order_month >= 202503
GROUP BY 1
