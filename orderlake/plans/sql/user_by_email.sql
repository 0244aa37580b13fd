SELECT DISTINCT request_id, u.*
FROM api_requests
JOIN ${list_users} u ON lower(strip_accents(u.email)) = lower(strip_accents(param))
WHERE route = 'user_by_email'
