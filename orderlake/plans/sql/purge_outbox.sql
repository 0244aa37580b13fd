SELECT *
FROM outbox
WHERE (processed AND processed_at < TIMESTAMPTZ '2025-06-11 14:30:00Z') IS NOT TRUE
