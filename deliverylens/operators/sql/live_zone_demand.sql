-- Final state of orders per zone in 15-minute windows aligned to midnight.
WITH o AS (
  SELECT DISTINCT order_id, delivery_zone, order_status, driver_id,
         date_trunc('hour', order_datetime) + to_minutes((minute(order_datetime) // 15) * 15) AS window_start
  FROM order_transactions
)
SELECT delivery_zone, window_start, window_start + INTERVAL 15 MINUTE AS window_end,
       count(DISTINCT order_id) AS orders,
       count(DISTINCT CASE WHEN order_status = 'canceled' THEN order_id END) AS canceled,
       count(DISTINCT driver_id) AS drivers
FROM o GROUP BY delivery_zone, window_start
