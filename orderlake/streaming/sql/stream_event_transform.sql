SELECT * REPLACE (epoch(order_date)::BIGINT AS order_date, epoch(deleted_at)::BIGINT AS deleted_at)
FROM ${enriched_events}
