WITH rollups AS (
    SELECT 'daily' AS rollup_name, order_date::TIMESTAMPTZ AS bucket, '' AS user_id,
           '' AS user_email, '' AS status, order_count, total_revenue AS total_amount,
           unique_customers
    FROM ${net_daily}
    UNION ALL
    SELECT 'hourly', order_hour, '', '', '', order_count, total_revenue, NULL FROM ${hourly_sales}
    UNION ALL
    SELECT 'user', order_date::TIMESTAMPTZ, user_id, user_email, '', order_count, total_spent, NULL
    FROM ${user_daily}
    UNION ALL
    SELECT 'status', order_date::TIMESTAMPTZ, '', '', status, order_count, total_amount, NULL
    FROM ${status_daily})
SELECT * EXCLUDE (unique_customers), total_amount::DOUBLE / order_count AS avg_order_value,
       unique_customers
FROM rollups
