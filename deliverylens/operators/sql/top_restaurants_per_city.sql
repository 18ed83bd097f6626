-- Top ten restaurants per city by distinct completed orders.
WITH o AS (
  SELECT order_id, any_value(restaurant_id) AS restaurant_id, any_value(total_amount) AS total_amount
  FROM order_transactions WHERE order_status = 'completed' GROUP BY order_id
),
r AS (
  SELECT restaurant_id, count(*) AS completed_orders, sum(total_amount)::DECIMAL(28,2) AS revenue
  FROM o GROUP BY restaurant_id
),
j AS (
  SELECT m.city, r.restaurant_id, m.name AS restaurant_name, r.completed_orders, r.revenue,
         row_number() OVER (PARTITION BY m.city ORDER BY r.completed_orders DESC, r.restaurant_id) AS rn
  FROM r JOIN restaurants_master m ON r.restaurant_id = m.restaurant_id
)
SELECT city, rn::INT AS rank, restaurant_id, restaurant_name, completed_orders, revenue
FROM j WHERE rn <= 10
