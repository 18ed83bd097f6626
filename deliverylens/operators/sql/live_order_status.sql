-- Final state of the current-status view: latest log per order (ties to the larger log ID).
WITH d AS (SELECT DISTINCT log_id, order_id, status, status_datetime FROM order_status_logs)
SELECT order_id,
       arg_max(status, (status_datetime, log_id)) AS current_status,
       max(status_datetime) AS status_at,
       min(status_datetime) AS first_seen,
       count(DISTINCT log_id) AS log_rows
FROM d GROUP BY order_id
