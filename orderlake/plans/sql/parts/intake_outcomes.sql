-- The outcome of each order request, without the id that an accepted one is given.
WITH decided AS (
    SELECT *,
           CASE WHEN NOT is_valid THEN 'invalid'
                WHEN user_id NOT IN (SELECT id FROM shop_users) THEN 'unknown_user'
                WHEN request_id IN (SELECT request_id FROM ${request_lines}
                                    WHERE product_id NOT IN (SELECT id FROM products))
                    THEN 'unknown_product'
                ELSE 'accepted' END AS outcome
    FROM ${checked_requests})
SELECT request_id, outcome, user_id, total_amount,
       CASE WHEN lower(status) = 'processing' THEN 'PREPARING'
            WHEN lower(status) = 'completed' THEN 'DELIVERED'
            WHEN lower(status) IN ('payment_processing', 'payment_confirmed', 'preparing',
                                   'shipped', 'delivered', 'cancelled', 'refunded')
                THEN upper(status)
            ELSE 'PENDING' END AS status,
       coalesce(nullif(shipping_address, ''), 'Not provided') AS shipping_address,
       items_count, date_trunc('second', received_at) AS created_at
FROM decided WHERE outcome = 'accepted'
UNION ALL BY NAME
SELECT request_id, outcome FROM decided WHERE outcome <> 'accepted'
