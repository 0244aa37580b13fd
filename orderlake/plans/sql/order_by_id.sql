SELECT DISTINCT request_id, o.*
FROM api_requests JOIN ${shown_orders} o ON o.id = param
WHERE route = 'get_order'
