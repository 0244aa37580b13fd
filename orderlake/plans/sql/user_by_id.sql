SELECT DISTINCT request_id, u.*
FROM api_requests JOIN ${list_users} u ON u.id = param
WHERE route = 'get_user'
