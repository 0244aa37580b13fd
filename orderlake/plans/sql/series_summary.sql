SELECT series_name, status, count(*) AS point_count, arg_max(value, moment)::DOUBLE AS latest,
       sum(value)::DOUBLE / count(*) AS mean, max(value)::DOUBLE AS peak,
       sum(value)::DOUBLE AS total
FROM (
    SELECT 'hourly_revenue' AS series_name, '' AS status, order_hour AS moment, revenue AS value
    FROM ${hourly_revenue_trend}
    UNION ALL SELECT 'orders_per_minute', '', order_minute, order_count FROM ${minute_rates}
    UNION ALL SELECT 'revenue_per_minute', '', order_minute, revenue FROM ${minute_rates}
    UNION ALL SELECT 'status_per_hour', status, order_hour, order_count FROM ${status_per_hour})
GROUP BY 1, 2
