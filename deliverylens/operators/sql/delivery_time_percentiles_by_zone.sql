-- Nearest-rank percentiles of total delivery minutes per zone.
WITH o AS (
  SELECT order_id, any_value(delivery_zone) AS delivery_zone,
         any_value(date_diff('minute', order_datetime, delivery_datetime)) AS v
  FROM order_transactions WHERE order_status = 'completed' GROUP BY order_id
),
r AS (
  SELECT delivery_zone, v,
         row_number() OVER (PARTITION BY delivery_zone ORDER BY v) AS rn,
         count(*) OVER (PARTITION BY delivery_zone) AS n
  FROM o WHERE v IS NOT NULL
)
SELECT delivery_zone, count(*) AS orders,
       min(CASE WHEN rn * 100 >= n * 50 THEN v END) AS p50,
       min(CASE WHEN rn * 100 >= n * 90 THEN v END) AS p90,
       min(CASE WHEN rn * 100 >= n * 99 THEN v END) AS p99,
       avg(v) AS mean_minutes
FROM r GROUP BY delivery_zone
