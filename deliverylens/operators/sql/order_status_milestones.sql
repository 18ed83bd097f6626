-- Per order: status milestones from the log and the minutes between them.
WITH p AS (
  SELECT order_id,
         min(status_datetime) FILTER (WHERE status = 'created') AS created_at,
         min(status_datetime) FILTER (WHERE status = 'accepted') AS accepted_at,
         min(status_datetime) FILTER (WHERE status = 'picked_up') AS picked_up_at,
         first(status ORDER BY status_datetime DESC, status ASC) FILTER (WHERE status IN ('completed', 'canceled', 'failed')) AS final_status,
         max(status_datetime) FILTER (WHERE status IN ('completed', 'canceled', 'failed')) AS final_at,
         count(DISTINCT status_datetime) FILTER (WHERE status = 'accepted') AS accept_times
  FROM order_status_logs GROUP BY order_id
)
SELECT order_id, created_at, accepted_at, picked_up_at, final_status, final_at,
       date_diff('minute', created_at, accepted_at) AS accept_min,
       date_diff('minute', accepted_at, picked_up_at) AS pickup_min,
       date_diff('minute', picked_up_at, final_at) AS finish_min,
       accept_times > 1 AS reassigned,
       order_id IN (SELECT order_id FROM order_transactions) AS has_order
FROM p
