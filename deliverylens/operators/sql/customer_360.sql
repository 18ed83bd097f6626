-- One profile row per master customer.
WITH o AS (
  SELECT order_id, any_value(customer_id) AS customer_id, any_value(order_status) AS order_status,
         any_value(total_amount) AS total_amount, any_value(order_datetime) AS order_datetime
  FROM order_transactions GROUP BY order_id
),
oa AS (
  SELECT customer_id, count(*) AS orders,
         count(*) FILTER (WHERE order_status = 'completed') AS completed_orders,
         sum(CASE WHEN order_status = 'completed' THEN total_amount END)::DECIMAL(28,2) AS total_spend,
         max(order_datetime) AS last_order_at
  FROM o GROUP BY customer_id
),
t AS (SELECT customer_id, count(*) AS tickets FROM support_tickets GROUP BY customer_id),
s AS (SELECT customer_id, count(*) AS sessions FROM customer_app_sessions GROUP BY customer_id),
i AS (
  SELECT customer_id, count(DISTINCT interaction_id) AS interactions,
         count(DISTINCT CASE WHEN event_type = 'conversion' THEN interaction_id END) AS conversions
  FROM campaign_interactions GROUP BY customer_id
)
SELECT c.customer_id, c.customer_segment, c.status,
       coalesce(oa.orders, 0)::BIGINT AS orders, coalesce(oa.completed_orders, 0)::BIGINT AS completed_orders,
       oa.total_spend, oa.last_order_at,
       coalesce(t.tickets, 0)::BIGINT AS tickets, coalesce(s.sessions, 0)::BIGINT AS sessions,
       coalesce(i.interactions, 0)::BIGINT AS interactions, coalesce(i.conversions, 0)::BIGINT AS conversions
FROM customers_master c
LEFT JOIN oa ON c.customer_id = oa.customer_id
LEFT JOIN t ON c.customer_id = t.customer_id
LEFT JOIN s ON c.customer_id = s.customer_id
LEFT JOIN i ON c.customer_id = i.customer_id
