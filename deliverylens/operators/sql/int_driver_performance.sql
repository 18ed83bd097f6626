-- Delivery outcomes and job acceptance per registered driver.
WITH m AS (
  SELECT driver_id,
         count(*) AS total_orders,
         count(*) FILTER (WHERE order_status = 'completed') AS completed_orders,
         count(*) FILTER (WHERE order_status = 'canceled') AS canceled_orders,
         count(*) FILTER (WHERE order_status = 'failed') AS failed_orders,
         avg(CASE WHEN order_status = 'completed' THEN date_diff('minute', pickup_datetime, delivery_datetime) END) AS mean_delivery,
         avg(CASE WHEN order_status = 'completed' THEN date_diff('minute', order_datetime, delivery_datetime) END) AS mean_total,
         count(*) FILTER (WHERE is_late_delivery) AS late_deliveries,
         sum(CASE WHEN order_status = 'completed' THEN total_amount ELSE 0 END) AS revenue,
         sum(CASE WHEN order_status = 'completed' THEN delivery_distance_km END)::DOUBLE
           / count(CASE WHEN order_status = 'completed' THEN delivery_distance_km END) AS mean_distance
  FROM order_transactions WHERE driver_id IS NOT NULL GROUP BY driver_id
),
per_order AS (
  SELECT order_id,
         min(CASE WHEN status = 'created' THEN status_datetime END) AS created_at,
         min(CASE WHEN status = 'accepted' THEN status_datetime END) AS accepted_at
  FROM order_status_logs GROUP BY order_id
),
a AS (
  SELECT o.driver_id, count(*) AS with_logs, count(p.accepted_at) AS accepted,
         avg(date_diff('minute', p.created_at, p.accepted_at)) AS mean_accept
  FROM (SELECT DISTINCT order_id, driver_id FROM order_transactions) o
  JOIN per_order p ON o.order_id = p.order_id
  GROUP BY o.driver_id
)
SELECT d.driver_id, d.vehicle_type, d.region, d.active_status, d.driver_rating, d.bonus_tier,
       m.total_orders AS total_orders_assigned, m.completed_orders, m.canceled_orders, m.failed_orders,
       round(m.mean_delivery * 100.0) / 100.0 + 0.0 AS avg_delivery_time_min,
       round(m.mean_total * 100.0) / 100.0 + 0.0 AS avg_total_time_min,
       m.late_deliveries,
       CASE WHEN m.completed_orders > 0 THEN round(m.late_deliveries::DOUBLE / m.completed_orders * 10000.0) / 10000.0 + 0.0 ELSE 0.0 END AS late_delivery_rate,
       CASE WHEN m.total_orders > 0 THEN round(m.completed_orders::DOUBLE / m.total_orders * 10000.0) / 10000.0 + 0.0 ELSE 0.0 END AS completion_rate,
       m.revenue::DECIMAL(28,2) AS total_revenue_delivered,
       round(m.mean_distance * 100.0) / 100.0 + 0.0 AS avg_delivery_distance_km,
       round(a.mean_accept * 100.0) / 100.0 + 0.0 AS avg_acceptance_time_min,
       CASE WHEN a.with_logs > 0 THEN round(a.accepted::DOUBLE / a.with_logs * 10000.0) / 10000.0 + 0.0 ELSE 0.0 END AS acceptance_rate
FROM drivers_master d
LEFT JOIN m ON d.driver_id = m.driver_id
LEFT JOIN a ON d.driver_id = a.driver_id
