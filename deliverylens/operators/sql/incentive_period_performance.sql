-- Each incentive record with its driver's completed deliveries in the record's month.
WITH o AS (
  SELECT order_id, any_value(driver_id) AS driver_id, any_value(order_datetime) AS order_datetime,
         any_value(date_diff('minute', pickup_datetime, delivery_datetime)) AS m
  FROM order_transactions WHERE order_status = 'completed' AND driver_id IS NOT NULL GROUP BY order_id
),
l AS (
  SELECT log_id, any_value(driver_id) AS driver_id, any_value(incentive_program) AS incentive_program,
         any_value(applied_date) AS applied_date, any_value(delivery_target) AS delivery_target
  FROM driver_incentive_logs GROUP BY log_id
),
x AS (
  SELECT l.log_id,
         count(o.order_id) FILTER (WHERE date_trunc('month', o.order_datetime)::DATE = date_trunc('month', l.applied_date)::DATE) AS inp,
         avg(o.m) FILTER (WHERE date_trunc('month', o.order_datetime)::DATE = date_trunc('month', l.applied_date)::DATE) AS avgm,
         count(o.order_id) AS total
  FROM l LEFT JOIN o ON l.driver_id = o.driver_id GROUP BY l.log_id
)
SELECT l.log_id, l.driver_id, l.incentive_program, l.applied_date, l.delivery_target,
       x.inp AS completed_in_period, x.avgm AS avg_delivery_min_in_period,
       (x.total - x.inp)::DOUBLE / 11.0 AS completed_per_other_month,
       x.inp >= l.delivery_target AS meets_target
FROM l JOIN x ON l.log_id = x.log_id
