-- Orders not finished within 60 minutes of creation.
WITH p AS (
  SELECT order_id,
         min(status_datetime) FILTER (WHERE status = 'created') AS created_at,
         min(status_datetime) FILTER (WHERE status IN ('completed', 'canceled', 'failed')) AS finished_at
  FROM order_status_logs GROUP BY order_id
)
SELECT order_id, created_at, finished_at,
       floor(date_diff('second', created_at, finished_at) / 60)::BIGINT AS minutes_open
FROM p
WHERE created_at IS NOT NULL
  AND (finished_at IS NULL OR date_diff('second', created_at, finished_at) > 3600)
