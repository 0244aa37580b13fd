WITH lines AS (
    SELECT * REPLACE (first_value(name) OVER (PARTITION BY id ORDER BY line_no DESC) AS name)
    FROM import_rows
    WHERE entity = 'product' AND import_rows.name IS NOT NULL AND price IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY id))
SELECT p.id, coalesce(l.name, p.name) AS name, p.description, p.price, p.category, p.image_url,
       p.is_active, p.deleted_at, if(l.id IS NULL, 'kept', 'updated') AS action
FROM products p LEFT JOIN lines l ON l.id = p.id
UNION ALL
SELECT id, name, description, price, category, image_url, true, NULL, 'inserted'
FROM lines WHERE id NOT IN (SELECT id FROM products)
