-- One parsed row for each of `messages`.
WITH fields AS (
    SELECT message_id,
           max(string) FILTER (name = 'eventType') AS event_type,
           max(string) FILTER (name = 'orderId') AS order_id,
           max(string) FILTER (name = 'userId') AS user_id,
           max(money) FILTER (name = 'totalAmount') AS total_amount,
           coalesce(max(coalesce(whole, -1)) FILTER (name = 'itemsCount' AND kind <> 'NULL'), 0)
               AS items_count,
           max(string) FILTER (name = 'status') AS status,
           max(moment) FILTER (name = 'createdAt') AS created_at,
           max(moment) FILTER (name = 'deletedAt') AS deleted_at,
           max(whole) FILTER (name = 'version') AS version
    FROM messages LEFT JOIN ${json_fields} USING (message_id)
    GROUP BY message_id),
judged AS (
    SELECT *,
           event_type = 'OrderCreated' AND order_id <> '' AND user_id <> ''
               AND status IS NOT NULL AND total_amount IS NOT NULL AND created_at IS NOT NULL
               AND items_count BETWEEN 0 AND 4294967295 AS creates,
           event_type = 'OrderDeleted' AND order_id <> ''
               AND deleted_at IS NOT NULL AND version IS NOT NULL AS deletes
    FROM fields)
SELECT message_id,
       CASE WHEN creates THEN 'created' WHEN deletes THEN 'deleted' ELSE 'rejected' END AS kind,
       CASE WHEN creates OR deletes THEN order_id END AS order_id,
       CASE WHEN creates THEN user_id END AS user_id,
       CASE WHEN creates THEN total_amount END AS total_amount,
       CASE WHEN creates THEN items_count END AS items_count,
       CASE WHEN creates THEN status END AS status,
       CASE WHEN creates THEN created_at WHEN deletes THEN deleted_at END AS event_time,
       CASE WHEN deletes THEN version END AS version
FROM judged
