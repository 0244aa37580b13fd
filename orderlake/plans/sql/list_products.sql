SELECT * EXCLUDE (deleted_at)
FROM products
WHERE is_active AND deleted_at IS NULL
ORDER BY created_at DESC NULLS LAST, id
