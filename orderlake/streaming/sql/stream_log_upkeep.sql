WITH grown_log AS (
    SELECT * FROM (SELECT * FROM order_log UNION ALL BY NAME SELECT * FROM ${stream_record_load})
    WHERE order_date >= TIMESTAMPTZ '2025-01-01 00:00:00Z'),
keys AS (
    SELECT order_date::DATE AS day, max((version, is_deleted))[2] AS is_deleted
    FROM grown_log
    GROUP BY grown_log.order_date, user_id, order_id),
days AS (
    SELECT day AS order_date, count(*) AS log_rows, count(*) FILTER (is_deleted = 1) AS tombstones
    FROM keys
    GROUP BY 1)
SELECT order_date, log_rows, tombstones, coalesce(order_count, 0) AS order_count,
       coalesce(total_revenue, 0)::DECIMAL(20, 2) AS total_revenue,
       coalesce(unique_customers, 0) AS unique_customers
FROM days LEFT JOIN ${daily_of_grown_log} USING (order_date)
