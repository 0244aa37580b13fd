-- The message of every outbox row.
SELECT id AS message_id, processed, event_type AS row_event_type,
       lower(aggregate_type) || '.events' AS topic, aggregate_id AS key,
       CASE WHEN NOT json_valid(payload) THEN json_object('eventType', event_type)::VARCHAR
            WHEN json_type(payload) <> 'OBJECT' THEN json_object('eventType', event_type)::VARCHAR
            WHEN list_contains(json_keys(payload), 'eventType') THEN payload
            ELSE json_merge_patch(payload, json_object('eventType', event_type))::VARCHAR
       END AS value
FROM outbox
