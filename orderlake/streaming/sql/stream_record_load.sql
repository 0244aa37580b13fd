WITH messages AS (SELECT * FROM topic_messages WHERE topic = 'orders_analytics'),
fields AS (
    SELECT *, CASE WHEN whole <= 4294967295 THEN whole END AS unsigned
    FROM ${json_fields} WHERE kind <> 'NULL'),
records AS (
    SELECT message_id,
           max(string) FILTER (name = 'order_id') AS order_id,
           max(string) FILTER (name = 'user_id') AS user_id,
           max(string) FILTER (name = 'user_email') AS user_email,
           to_timestamp(max(unsigned) FILTER (name = 'order_date')) AS order_date,
           max(money) FILTER (name = 'total_amount') AS total_amount,
           max(unsigned) FILTER (name = 'items_count') AS items_count,
           max(string) FILTER (name = 'status') AS status,
           max(string) FILTER (name = 'payment_method') AS payment_method,
           max(string) FILTER (name = 'payment_status') AS payment_status,
           TIMESTAMPTZ '2025-06-18 14:30:00Z' AS created_at,
           max(whole) FILTER (name = 'version') AS version,
           coalesce(max(string) FILTER (name = 'event_type'), 'CREATED') AS event_type,
           to_timestamp(max(unsigned) FILTER (name = 'deleted_at')) AS deleted_at,
           coalesce(max(whole) FILTER (name = 'is_deleted'), 0)::INTEGER AS is_deleted
    FROM fields
    GROUP BY message_id
    HAVING count(*) FILTER (name = 'event_type' AND string IS NULL
                            OR name = 'deleted_at' AND unsigned IS NULL
                            OR name = 'is_deleted' AND coalesce(whole, 2) > 1) = 0)
SELECT * FROM records WHERE COLUMNS(* EXCLUDE (deleted_at)) IS NOT NULL
