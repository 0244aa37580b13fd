SELECT *, quantity::BIGINT - reserved AS available
FROM (
    SELECT coalesce(p.id, i.product_id) AS product_id,
           CASE WHEN p.id IS NULL THEN 'kept' WHEN i.id IS NULL THEN 'inserted' ELSE 'updated'
           END AS action,
           if(p.id IS NULL, i.quantity, 100) AS quantity, coalesce(i.reserved, 0) AS reserved
    FROM ${upsert_products} p FULL JOIN inventory i ON i.product_id = p.id)
