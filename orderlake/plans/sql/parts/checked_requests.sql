-- Each order request with its values and whether it meets the request schema.
WITH requests AS (
    SELECT DISTINCT request_id, received_at, body,
           CASE WHEN json_valid(body) THEN body END AS doc
    FROM api_requests WHERE route = 'create_order'),
checked_lines AS ${request_lines}
SELECT request_id, received_at, body,
       doc ->> 'userId' AS user_id,
       TRY_CAST(round(TRY_CAST(doc ->> 'totalAmount' AS DECIMAL(38, 12)), 2) AS DECIMAL(10, 2))
           AS total_amount,
       doc ->> 'status' AS status,
       doc ->> 'shippingAddress' AS shipping_address,
       coalesce(json_array_length(doc -> 'items'), 0)::BIGINT AS items_count,
       coalesce(
           json_type(doc) = 'OBJECT'
           AND list_has_all(['userId', 'totalAmount', 'shippingAddress', 'status', 'items'],
                            json_keys(doc))
           AND json_type(doc, 'userId') = 'VARCHAR' AND user_id <> ''
           AND regexp_full_match(doc ->> 'totalAmount', '(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
           AND TRY_CAST(doc ->> 'totalAmount' AS DOUBLE) > 0 AND total_amount IS NOT NULL
           AND coalesce(json_type(doc, 'shippingAddress'), 'NULL') IN ('VARCHAR', 'NULL')
           AND coalesce(json_type(doc, 'status'), 'NULL') IN ('VARCHAR', 'NULL')
           AND coalesce(json_type(doc, 'items'), 'NULL') IN ('ARRAY', 'NULL')
           AND request_id NOT IN (SELECT request_id FROM checked_lines WHERE NOT is_valid),
           false) AS is_valid
FROM requests
