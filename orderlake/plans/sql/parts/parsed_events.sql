WITH messages AS (SELECT * FROM topic_messages WHERE topic = 'order.events')
SELECT * FROM ${events_of_messages}
