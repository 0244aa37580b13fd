SELECT *, row_number() OVER (
    PARTITION BY user_id ORDER BY created_at DESC NULLS LAST, id) AS position
FROM ${shown_orders}
WHERE user_id IN (SELECT param FROM api_requests WHERE route = 'user_orders')
