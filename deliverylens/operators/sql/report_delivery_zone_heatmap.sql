-- Demand, supply and service level per delivery zone and month.
WITH z AS (
  SELECT delivery_zone, date_trunc('month', order_datetime) AS order_month,
         count(*) AS total_orders,
         count(*) FILTER (WHERE order_status = 'completed') AS completed_orders,
         count(*) FILTER (WHERE order_status = 'canceled') AS canceled_orders,
         count(*) FILTER (WHERE order_status = 'failed') AS failed_orders,
         avg(CASE WHEN order_status = 'completed' THEN date_diff('minute', pickup_datetime, delivery_datetime) END) AS mean_delivery,
         avg(CASE WHEN order_status = 'completed' THEN date_diff('minute', order_datetime, delivery_datetime) END) AS mean_total,
         count(*) FILTER (WHERE is_late_delivery) AS late_deliveries,
         count(DISTINCT driver_id) AS active_drivers,
         sum(CASE WHEN order_status = 'completed' THEN delivery_distance_km END)::DOUBLE
           / count(CASE WHEN order_status = 'completed' THEN delivery_distance_km END) AS mean_distance,
         sum(CASE WHEN order_status = 'completed' THEN total_amount END) AS revenue
  FROM order_transactions GROUP BY ALL
),
r AS (SELECT region, count(*) AS registered FROM drivers_master GROUP BY region)
SELECT z.delivery_zone, z.order_month, z.total_orders, z.completed_orders, z.canceled_orders,
       z.failed_orders,
       CASE WHEN z.total_orders > 0 THEN round(z.completed_orders::DOUBLE / z.total_orders * 10000.0) / 10000.0 + 0.0 ELSE 0.0 END AS completion_rate,
       CASE WHEN z.total_orders > 0 THEN round(z.canceled_orders::DOUBLE / z.total_orders * 10000.0) / 10000.0 + 0.0 ELSE 0.0 END AS cancellation_rate,
       round(z.mean_delivery * 100.0) / 100.0 + 0.0 AS avg_delivery_time_min,
       round(z.mean_total * 100.0) / 100.0 + 0.0 AS avg_total_time_min,
       z.late_deliveries,
       CASE WHEN z.completed_orders > 0 THEN round(z.late_deliveries::DOUBLE / z.completed_orders * 10000.0) / 10000.0 + 0.0 ELSE 0.0 END AS late_delivery_rate,
       z.active_drivers,
       coalesce(r.registered, 0)::BIGINT AS total_registered_drivers,
       CASE WHEN z.active_drivers > 0 THEN round(z.total_orders::DOUBLE / z.active_drivers * 100.0) / 100.0 + 0.0 END AS orders_per_driver,
       round(z.mean_distance * 100.0) / 100.0 + 0.0 AS avg_delivery_distance_km,
       coalesce(round(z.revenue::DOUBLE * 100.0) / 100.0 + 0.0, 0.0) AS total_revenue
FROM z LEFT JOIN r ON z.delivery_zone = r.region
ORDER BY z.delivery_zone NULLS LAST, z.order_month NULLS LAST
