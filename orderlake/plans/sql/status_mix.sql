SELECT lookback_days, status, count(*) AS order_count
FROM (SELECT *, unnest([30, 7]) AS lookback_days FROM ${active_orders})
WHERE order_date::DATE >= DATE '2025-06-18' - lookback_days
GROUP BY ALL
