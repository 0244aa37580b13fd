SELECT request_id, line_no, product_id, quantity, price, created_at
FROM ${request_lines} JOIN ${intake_outcomes} USING (request_id)
WHERE outcome = 'accepted'
