SELECT event_type,
       count(*) FILTER (NOT processed) AS pending_count,
       count(*) FILTER (processed) AS processed_count,
       count(*) FILTER (processed IS NULL) AS unflagged_count,
       (SELECT count(*) FROM outbox WHERE NOT processed) AS all_pending
FROM outbox
GROUP BY event_type
