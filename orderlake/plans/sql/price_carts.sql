SELECT cart_id, count(DISTINCT product_id) AS product_count, sum(quantity)::BIGINT AS units,
       sum(quantity * price::DECIMAL(20, 2))::DECIMAL(30, 2) AS subtotal,
       if(subtotal >= 50000, 0, 3000)::DECIMAL(10, 2) AS shipping,
       (subtotal + shipping)::DECIMAL(30, 2) AS total
FROM cart_lines JOIN ${list_products} ON id = product_id
GROUP BY cart_id
