SELECT *, row_number() OVER (
    PARTITION BY lower(strip_accents(category))
    ORDER BY lower(strip_accents(name)) COLLATE en, id) AS position
FROM ${list_products}
WHERE lower(strip_accents(category)) IN (
    SELECT lower(strip_accents(param)) FROM api_requests WHERE route = 'category_products')
