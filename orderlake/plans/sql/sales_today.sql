SELECT * FROM ${net_daily} WHERE order_date = DATE '2025-06-18'
