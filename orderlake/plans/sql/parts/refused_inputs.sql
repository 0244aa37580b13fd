-- The dead letters without their reasons.
WITH parsed AS ${parsed_events}
SELECT DISTINCT 'intake' AS stage, request_id AS source_id, body AS raw
FROM api_requests JOIN ${intake_outcomes} USING (request_id) WHERE outcome <> 'accepted'
UNION ALL
SELECT if(kind = 'rejected', 'parse', 'enrich'), message_id::VARCHAR, value
FROM topic_messages JOIN parsed USING (message_id)
WHERE message_id NOT IN (SELECT message_id FROM ${records_of_events})
UNION ALL
SELECT 'load', message_id::VARCHAR, value
FROM topic_messages
WHERE topic = 'orders_analytics'
  AND message_id NOT IN (SELECT message_id FROM ${stream_record_load})
