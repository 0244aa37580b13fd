SELECT id, aggregate_id, aggregate_type, event_type, payload, created_at,
       row_number() OVER (ORDER BY created_at NULLS FIRST, id) AS position
FROM outbox
WHERE NOT processed
QUALIFY position <= 100
