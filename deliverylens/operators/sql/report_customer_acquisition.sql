-- New customers per campaign and platform with behaviour and acquisition cost.
WITH co AS (
  SELECT customer_id,
         count(*) FILTER (WHERE order_status = 'completed') AS completed_orders,
         sum(CASE WHEN order_status = 'completed' THEN total_amount ELSE 0 END) AS total_spend,
         round(sum(CASE WHEN order_status = 'completed' THEN total_amount END)::DOUBLE
           / count(CASE WHEN order_status = 'completed' THEN total_amount END) * 100.0) / 100.0 + 0.0 AS avg_order_value,
         min(order_datetime) AS first_order_datetime,
         date_diff('day', min(order_datetime), max(order_datetime)) AS active_days_span,
         count(*) FILTER (WHERE order_status = 'completed') > 1 AS is_repeat_customer
  FROM order_transactions GROUP BY customer_id
),
t AS (
  SELECT campaign_id, customer_id, platform, min(interaction_datetime) AS first_touch
  FROM campaign_interactions WHERE is_new_customer GROUP BY ALL
),
g AS (
  SELECT t.campaign_id, t.platform,
         count(DISTINCT t.customer_id) AS new_customers_acquired,
         round(sum(co.total_spend)::DOUBLE / count(co.total_spend) * 100.0) / 100.0 + 0.0 AS avg_customer_total_spend,
         round(sum(co.avg_order_value::DECIMAL(18,4))::DOUBLE / count(co.avg_order_value) * 100.0) / 100.0 + 0.0 AS avg_order_value,
         round(avg(co.completed_orders) * 100.0) / 100.0 + 0.0 AS avg_orders_per_customer,
         count(*) FILTER (WHERE co.is_repeat_customer) AS repeat_customers,
         round((count(*) FILTER (WHERE co.is_repeat_customer))::DOUBLE / count(*) * 10000.0) / 10000.0 + 0.0 AS repeat_rate,
         round(avg(co.active_days_span) * 100.0) / 100.0 + 0.0 AS avg_active_days,
         round(avg(date_diff('hour', t.first_touch, co.first_order_datetime)) * 100.0) / 100.0 + 0.0 AS avg_hours_to_first_purchase
  FROM t LEFT JOIN co ON t.customer_id = co.customer_id
  GROUP BY t.campaign_id, t.platform
),
cc AS (SELECT campaign_id, sum(ad_cost) AS cost FROM campaign_interactions GROUP BY campaign_id)
SELECT g.campaign_id, c.campaign_name, c.campaign_type, c.channel, g.platform,
       g.new_customers_acquired, g.avg_customer_total_spend, g.avg_order_value,
       g.avg_orders_per_customer, g.repeat_customers, g.repeat_rate, g.avg_active_days,
       g.avg_hours_to_first_purchase,
       round(cc.cost::DOUBLE * 100.0) / 100.0 + 0.0 AS total_marketing_cost,
       CASE WHEN g.new_customers_acquired > 0 THEN round(cc.cost::DOUBLE / g.new_customers_acquired * 100.0) / 100.0 + 0.0 END AS cac
FROM g
LEFT JOIN campaign_master c ON g.campaign_id = c.campaign_id
LEFT JOIN cc ON g.campaign_id = cc.campaign_id
ORDER BY g.campaign_id NULLS LAST, g.platform NULLS LAST
