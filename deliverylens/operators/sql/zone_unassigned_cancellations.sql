-- Canceled orders never accepted by a driver, per zone and month.
WITH c AS (
  SELECT order_id, any_value(delivery_zone) AS delivery_zone, any_value(order_datetime) AS order_datetime
  FROM order_transactions WHERE order_status = 'canceled' GROUP BY order_id
),
a AS (SELECT DISTINCT order_id FROM order_status_logs WHERE status = 'accepted')
SELECT c.delivery_zone, date_trunc('month', c.order_datetime) AS order_month,
       count(*) AS canceled_orders,
       count(*) FILTER (WHERE a.order_id IS NULL) AS unassigned_cancellations,
       (count(*) FILTER (WHERE a.order_id IS NULL))::DOUBLE / count(*) AS unassigned_share
FROM c LEFT JOIN a ON c.order_id = a.order_id
GROUP BY 1, 2
