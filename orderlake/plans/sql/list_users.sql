SELECT id, email, name, phone, created_at, updated_at
FROM shop_users
WHERE deleted_at IS NULL
ORDER BY created_at DESC NULLS LAST, id
