SELECT order_date, status, order_count AS net_orders, total_amount AS net_amount
FROM ${status_daily}
