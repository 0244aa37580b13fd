WITH messages AS (SELECT * FROM ${outbox_messages} WHERE topic = 'order.events'),
parsed AS ${events_of_messages},
grown_log AS (SELECT *, 0 AS created_at FROM ${records_of_events})
SELECT * FROM ${daily_of_grown_log}
