-- Lifetime order totals per customer ID found in orders.
WITH t AS (
  SELECT customer_id,
         count(*) AS total_orders,
         count(*) FILTER (WHERE order_status = 'completed') AS completed_orders,
         sum(CASE WHEN order_status = 'completed' THEN total_amount ELSE 0 END) AS total_spend,
         sum(CASE WHEN order_status = 'completed' THEN total_amount END)::DOUBLE
           / count(CASE WHEN order_status = 'completed' THEN total_amount END) AS mean_value,
         min(order_datetime) AS first_order_datetime,
         max(order_datetime) AS last_order_datetime
  FROM order_transactions GROUP BY customer_id
)
SELECT t.customer_id, c.signup_date, c.customer_segment, c.status AS customer_status,
       c.referral_source, c.gender, t.total_orders, t.completed_orders,
       t.total_spend::DECIMAL(28,2) AS total_spend,
       round(t.mean_value * 100.0) / 100.0 + 0.0 AS avg_order_value,
       t.first_order_datetime, t.last_order_datetime,
       date_diff('day', t.first_order_datetime, t.last_order_datetime) AS active_days_span,
       t.completed_orders > 1 AS is_repeat_customer
FROM t LEFT JOIN customers_master c ON t.customer_id = c.customer_id
