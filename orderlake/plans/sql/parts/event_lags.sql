-- Per load day, the sorted delays of the events first loaded on it.
SELECT loaded::DATE AS load_date, list_sort(list(epoch_ms(loaded) - version)) AS lags
FROM (SELECT version, min(created_at) AS loaded FROM order_log
      GROUP BY order_id, version, event_type)
GROUP BY 1
