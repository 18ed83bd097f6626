-- Driver performance by vehicle type and region with subtotals and a total.
WITH j AS (
  SELECT d.driver_id, d.vehicle_type, d.region, o.order_status, o.is_late_delivery,
         date_diff('minute', o.pickup_datetime, o.delivery_datetime) AS dm
  FROM order_transactions o JOIN drivers_master d ON o.driver_id = d.driver_id
)
SELECT CASE grouping(vehicle_type, region) WHEN 0 THEN 'vehicle_region' WHEN 1 THEN 'vehicle'
            WHEN 2 THEN 'region' ELSE 'all' END AS level,
       vehicle_type, region,
       count(DISTINCT driver_id) AS drivers, count(*) AS orders,
       count(*) FILTER (WHERE order_status = 'completed') AS completed_orders,
       (count(*) FILTER (WHERE order_status = 'completed'))::DOUBLE / count(*) AS completion_rate,
       avg(CASE WHEN order_status = 'completed' THEN dm END) AS avg_delivery_time_min,
       count(*) FILTER (WHERE is_late_delivery) AS late_deliveries
FROM j GROUP BY CUBE (vehicle_type, region)
