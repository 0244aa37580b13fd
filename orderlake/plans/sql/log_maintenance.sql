SELECT (year(order_date) * 100 + month(order_date))::INTEGER AS order_month,
       count(*) AS rows_before,
       count(*) FILTER (fate = 'dropped') AS dropped_rows,
       count(*) FILTER (fate = 'expired') AS expired_rows,
       count(*) FILTER (fate = 'superseded') AS superseded_rows,
       count(*) FILTER (fate = 'kept') AS kept_rows
FROM (
    SELECT order_date,
           CASE WHEN order_date < TIMESTAMPTZ '2025-01-01 00:00:00Z' THEN 'dropped'
                WHEN first_value(is_deleted = 1
                                 AND deleted_at <= TIMESTAMPTZ '2025-06-11 14:30:00Z')
                     OVER versions THEN 'expired'
                WHEN row_number() OVER versions = 1 THEN 'kept'
                ELSE 'superseded' END AS fate
    FROM order_log
    WINDOW versions AS (
        PARTITION BY order_date, user_id, order_id
        ORDER BY version DESC, is_deleted DESC, created_at DESC, user_email DESC))
GROUP BY 1
