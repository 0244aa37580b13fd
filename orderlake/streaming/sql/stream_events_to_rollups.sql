WITH grown_log AS (
    SELECT * FROM order_log
    UNION ALL BY NAME
    SELECT *, TIMESTAMPTZ '2025-06-18 14:30:00Z' AS created_at FROM ${enriched_events})
SELECT * FROM ${daily_of_grown_log}
