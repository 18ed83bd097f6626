-- Customers with two or more distinct orders per restaurant.
WITH pc AS (
  SELECT restaurant_id, customer_id, count(DISTINCT order_id) AS n
  FROM order_transactions WHERE customer_id IS NOT NULL AND restaurant_id IS NOT NULL GROUP BY ALL
),
pr AS (
  SELECT restaurant_id, count(*) AS customers, count(*) FILTER (WHERE n >= 2) AS repeat_customers
  FROM pc GROUP BY restaurant_id
)
SELECT pr.restaurant_id, m.name AS restaurant_name, pr.customers, pr.repeat_customers,
       pr.repeat_customers::DOUBLE / pr.customers AS reorder_rate
FROM pr LEFT JOIN restaurants_master m ON pr.restaurant_id = m.restaurant_id
