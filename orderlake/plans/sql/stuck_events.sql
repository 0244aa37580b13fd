SELECT id, event_type, retry_count, created_at,
       row_number() OVER (ORDER BY retry_count DESC, id) AS position
FROM outbox
WHERE NOT processed AND retry_count > 3
QUALIFY position <= 10
