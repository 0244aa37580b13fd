SELECT *, row_number() OVER (ORDER BY total_revenue DESC, product_name) AS position
FROM (
    SELECT product_name, sum(quantity)::BIGINT AS total_sold,
           sum(revenue)::DECIMAL(30, 2) AS total_revenue
    FROM ${product_sales}
    WHERE order_date >= DATE '2025-06-11'
    GROUP BY product_name)
QUALIFY position <= 10
