-- Complaint mix, compensation, complaint rate and reordering per restaurant on tickets.
WITH ti AS (
  SELECT t.*, date_trunc('month', t.opened_datetime) AS opened_month,
         date_diff('minute', t.opened_datetime, t.resolved_datetime) AS resolution_time_min
  FROM support_tickets t LEFT JOIN (SELECT order_id FROM order_transactions) o ON t.order_id = o.order_id
),
g AS (
  SELECT restaurant_id, count(*) AS total_complaints,
         count(*) FILTER (WHERE issue_type = 'food') AS food_complaints,
         count(*) FILTER (WHERE issue_sub_type = 'wrong_item') AS wrong_item_complaints,
         count(*) FILTER (WHERE issue_sub_type = 'cold') AS cold_food_complaints,
         count(*) FILTER (WHERE issue_type = 'payment') AS payment_complaints,
         round(avg(resolution_time_min) * 100.0) / 100.0 + 0.0 AS avg_resolution_time_min,
         round(avg(csat_score) * 100.0) / 100.0 + 0.0 AS avg_csat_score,
         sum(compensation_amount)::DECIMAL(28,2) AS total_compensation,
         round(sum(compensation_amount)::DOUBLE / count(compensation_amount) * 100.0) / 100.0 + 0.0 AS avg_compensation,
         count(DISTINCT customer_id) AS unique_affected_customers
  FROM ti WHERE restaurant_id IS NOT NULL GROUP BY restaurant_id
),
o AS (SELECT restaurant_id, count(*) AS total_orders FROM order_transactions WHERE restaurant_id IS NOT NULL GROUP BY restaurant_id),
x AS (
  SELECT t.restaurant_id, count(DISTINCT t.customer_id) AS reordered
  FROM support_tickets t
  WHERE t.restaurant_id IS NOT NULL AND EXISTS (
    SELECT 1 FROM order_transactions o
    WHERE o.customer_id = t.customer_id AND o.restaurant_id = t.restaurant_id
      AND o.order_datetime > t.opened_datetime)
  GROUP BY t.restaurant_id
)
SELECT g.restaurant_id, r.name AS restaurant_name, r.category AS restaurant_category, r.city,
       r.average_rating, g.total_complaints, g.food_complaints, g.wrong_item_complaints,
       g.cold_food_complaints, g.payment_complaints, g.avg_resolution_time_min, g.avg_csat_score,
       g.total_compensation, g.avg_compensation, g.unique_affected_customers, o.total_orders,
       CASE WHEN o.total_orders > 0 THEN round(g.total_complaints::DOUBLE / o.total_orders * 10000.0) / 10000.0 + 0.0 ELSE 0.0 END AS complaint_to_order_ratio,
       g.unique_affected_customers AS customers_with_complaints,
       coalesce(x.reordered, 0)::BIGINT AS customers_reordered_after_complaint,
       CASE WHEN g.unique_affected_customers > 0 THEN round(coalesce(x.reordered, 0)::DOUBLE / g.unique_affected_customers * 10000.0) / 10000.0 + 0.0 ELSE 0.0 END AS repeat_after_complaint_rate
FROM g LEFT JOIN restaurants_master r ON g.restaurant_id = r.restaurant_id
LEFT JOIN o ON g.restaurant_id = o.restaurant_id
LEFT JOIN x ON g.restaurant_id = x.restaurant_id
ORDER BY g.total_complaints DESC, g.restaurant_id
