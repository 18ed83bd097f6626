-- Orders with customer, driver and restaurant attributes.
SELECT o.order_id, o.customer_id, o.restaurant_id, o.driver_id, o.order_datetime,
       o.pickup_datetime, o.delivery_datetime, o.order_status, o.delivery_zone, o.total_amount,
       o.payment_method, o.is_late_delivery, o.delivery_distance_km,
       date_trunc('month', o.order_datetime) AS order_month,
       date_diff('minute', o.order_datetime, o.pickup_datetime) AS wait_time_min,
       date_diff('minute', o.pickup_datetime, o.delivery_datetime) AS delivery_time_min,
       date_diff('minute', o.order_datetime, o.delivery_datetime) AS total_time_min,
       c.customer_segment, c.status AS customer_status, c.signup_date AS customer_signup_date,
       c.gender, d.vehicle_type, d.region AS driver_region, d.driver_rating, d.bonus_tier,
       r.name AS restaurant_name, r.category AS restaurant_category, r.city AS restaurant_city,
       r.average_rating AS restaurant_rating
FROM order_transactions o
LEFT JOIN customers_master c ON o.customer_id = c.customer_id
LEFT JOIN drivers_master d ON o.driver_id = d.driver_id
LEFT JOIN restaurants_master r ON o.restaurant_id = r.restaurant_id
