SELECT u.id AS user_id,
       count(o.id) - count(o.deleted_at) AS deleted_now,
       coalesce(sum(o.total_amount) FILTER (o.deleted_at IS NULL), 0)::DECIMAL(20, 2)
           AS amount_removed,
       count(o.id) AS deleted_total,
       0::BIGINT AS remaining,
       (coalesce(sum(o.unsent), 0) + deleted_now)::BIGINT AS unsent_deletes
FROM shop_users u LEFT JOIN ${orders_with_unsent_deletes} o ON o.user_id = u.id
WHERE u.deleted_at IS NOT NULL
GROUP BY u.id
