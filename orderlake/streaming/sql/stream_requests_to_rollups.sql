WITH grown_log AS (
    SELECT * FROM order_log
    UNION ALL BY NAME
    SELECT * FROM ${requested_tombstones}
    UNION ALL BY NAME
    SELECT 'new ' || request_id AS order_id, user_id, created_at AS order_date,
           total_amount, status,
           0 AS is_deleted
    FROM ${intake_outcomes} WHERE outcome = 'accepted')
SELECT * FROM ${daily_of_grown_log}
