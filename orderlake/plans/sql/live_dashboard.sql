SELECT count(*) FILTER (last_hour) AS orders_last_hour,
       coalesce(sum(total_amount) FILTER (last_hour), 0)::DECIMAL(20, 2) AS revenue_last_hour,
       count(*) FILTER (last_day AND status = 'PENDING') AS pending_orders,
       count(*) FILTER (
           last_hour AND status IN ('PAYMENT_CONFIRMED', 'PREPARING', 'SHIPPED', 'DELIVERED'))
           AS successful_orders
FROM (
    SELECT *, order_date >= TIMESTAMPTZ '2025-06-18 13:30:00Z' AS last_hour,
           order_date >= TIMESTAMPTZ '2025-06-17 14:30:00Z' AS last_day
    FROM ${active_orders})
