WITH messages AS (SELECT * FROM topic_messages WHERE topic = 'orders_analytics'),
discounts AS (
    SELECT message_id, money AS discount FROM ${json_fields} WHERE name = 'discount_amount'),
grown_log AS (
    SELECT * FROM order_log
    UNION ALL BY NAME
    SELECT * FROM ${stream_record_load} LEFT JOIN discounts USING (message_id))
SELECT order_date::DATE AS order_date, count(*) AS order_count,
       sum(coalesce(discount, 0))::DECIMAL(20, 2) AS total_discount,
       sum(total_amount - coalesce(discount, 0))::DECIMAL(20, 2) AS total_revenue,
       count(DISTINCT user_id) AS unique_customers
FROM ${active_of_grown_log}
WHERE is_sale
GROUP BY 1
