SELECT DISTINCT request_id, p.* EXCLUDE (deleted_at)
FROM api_requests JOIN products p ON p.id = param
WHERE route = 'get_product' AND p.deleted_at IS NULL
