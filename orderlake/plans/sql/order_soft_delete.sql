SELECT request_id, order_id, outcome,
       CASE WHEN outcome = 'deleted' THEN admin_id END AS deleted_by,
       CASE WHEN outcome = 'deleted' THEN date_trunc('second', received_at) END AS deleted_at,
       CASE WHEN outcome = 'deleted' THEN epoch_ms(received_at) END AS version
FROM (
    SELECT r.*, r.param AS order_id,
           CASE WHEN coalesce(admin_id, '') = '' THEN 'no_actor'
                WHEN o.id IS NULL THEN 'not_found'
                WHEN o.deleted_at IS NOT NULL OR count(nullif(admin_id, '')) OVER (
                    PARTITION BY param ORDER BY received_at, request_id) > 1 THEN 'already_deleted'
                ELSE 'deleted' END AS outcome
    FROM (SELECT DISTINCT * FROM api_requests WHERE route = 'delete_order') r
    LEFT JOIN shop_orders o ON o.id = r.param)
