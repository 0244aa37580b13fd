SELECT * FROM order_log
