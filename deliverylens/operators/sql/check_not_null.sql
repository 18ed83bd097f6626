-- Staged orders whose customer_id is NULL.
SELECT order_id, customer_id, restaurant_id, driver_id, order_datetime, pickup_datetime,
       delivery_datetime, order_status, delivery_zone, total_amount, payment_method,
       is_late_delivery, delivery_distance_km,
       date_trunc('month', order_datetime) AS order_month,
       date_diff('minute', order_datetime, pickup_datetime) AS wait_time_min,
       date_diff('minute', pickup_datetime, delivery_datetime) AS delivery_time_min,
       date_diff('minute', order_datetime, delivery_datetime) AS total_time_min
FROM order_transactions
WHERE customer_id IS NULL
