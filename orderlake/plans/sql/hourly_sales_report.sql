SELECT *, row_number() OVER (ORDER BY order_hour DESC) AS position
FROM ${hourly_sales}
WHERE order_hour BETWEEN TIMESTAMPTZ '2025-05-01 00:00:00Z' AND TIMESTAMPTZ '2025-06-03 06:00:00Z'
QUALIFY position <= 24
