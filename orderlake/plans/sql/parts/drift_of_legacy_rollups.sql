WITH legacy(rollup_name, order_date, orders, revenue) AS (
    SELECT 'daily', order_date, order_count, total_revenue FROM stored_daily
    UNION ALL SELECT 'hourly', order_hour::DATE, order_count, total_revenue FROM stored_hourly
    UNION ALL SELECT 'user', order_date, order_count, total_spent FROM stored_user
    UNION ALL SELECT 'status', order_date, order_count, total_amount FROM stored_status),
counted AS (
    SELECT rollup_name, order_date::DATE AS order_date, total_amount
    FROM (SELECT *, unnest(['daily', 'hourly', 'user', 'status']) AS rollup_name
          FROM ${active_orders})
    WHERE rollup_name IN ('user', 'status') OR upper(status) NOT IN ('CANCELLED', 'REFUNDED'))
SELECT rollup_name, order_date,
       coalesce(sum(orders), 0)::BIGINT AS stored_orders,
       coalesce(sum(revenue), 0)::DECIMAL(20, 2) AS stored_revenue,
       count(total_amount) AS expected_orders,
       coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS expected_revenue,
       stored_orders = expected_orders AND stored_revenue = expected_revenue AS in_sync
FROM (SELECT * FROM legacy UNION ALL BY NAME SELECT * FROM counted)
GROUP BY 1, 2
