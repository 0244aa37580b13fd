SELECT request_id, 'Order' AS aggregate_type, 'OrderCreated' AS event_type, false AS processed,
       0 AS retry_count, user_id, total_amount, items_count, status,
       strftime(created_at, '%Y-%m-%dT%H:%M:%S.000Z') AS created_text
FROM ${intake_outcomes}
WHERE outcome = 'accepted'
