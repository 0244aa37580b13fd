-- The active orders that count as sales.
SELECT * FROM ${active_orders} WHERE upper(status) NOT IN ('CANCELLED', 'REFUNDED')
