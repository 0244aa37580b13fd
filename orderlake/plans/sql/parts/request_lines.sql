-- Each element of an order request's items, and whether it is a proper line.
SELECT request_id, line_no::INTEGER AS line_no,
       line ->> 'productId' AS product_id,
       TRY_CAST(units AS INTEGER) AS quantity,
       TRY_CAST(round(amount, 2) AS DECIMAL(10, 2)) AS price,
       coalesce(
           list_sort(json_keys(line)) = ['price', 'productId', 'quantity']
           AND json_type(line, 'productId') = 'VARCHAR' AND product_id <> ''
           AND regexp_full_match(line ->> 'quantity', '(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
           AND regexp_full_match(line ->> 'price', '(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
           AND quantity = units AND quantity >= 1 AND amount > 0 AND price IS NOT NULL,
           false) AS is_valid
FROM (
    SELECT request_id, unnest(items) AS line, generate_subscripts(items, 1) AS line_no,
           TRY_CAST(line ->> 'quantity' AS DECIMAL(38, 12)) AS units,
           TRY_CAST(line ->> 'price' AS DECIMAL(38, 12)) AS amount
    FROM (
        SELECT DISTINCT request_id,
               json_extract(CASE WHEN json_valid(body) THEN body END, '$.items[*]') AS items
        FROM api_requests WHERE route = 'create_order'))
