-- Return rate, spend, cost and recency per retargeting campaign.
WITH u AS (
  SELECT i.campaign_id, i.customer_id, i.is_new_customer,
         min(i.interaction_datetime) AS first_touch,
         count(*) FILTER (WHERE i.event_type = 'conversion') AS conversions,
         sum(CASE WHEN i.event_type = 'conversion' THEN i.revenue ELSE 0 END) AS revenue,
         sum(i.ad_cost) AS cost
  FROM campaign_interactions i
  WHERE i.campaign_id IN (SELECT campaign_id FROM campaign_master WHERE campaign_type = 'retargeting')
  GROUP BY ALL
),
h AS (SELECT customer_id, max(order_datetime) AS last_order, count(*) AS order_count
      FROM order_transactions GROUP BY customer_id),
g AS (
  SELECT u.campaign_id,
         count(DISTINCT u.customer_id) AS targeted_customers,
         count(DISTINCT CASE WHEN u.conversions > 0 THEN u.customer_id END) AS returned_customers,
         sum(u.revenue) AS revenue,
         sum(u.revenue)::DOUBLE / count(u.revenue) AS mean_revenue,
         avg(date_diff('day', h.last_order, u.first_touch)) AS mean_days,
         sum(u.cost) AS cost,
         count(DISTINCT CASE WHEN NOT u.is_new_customer THEN u.customer_id END) AS existing_customers_targeted,
         avg(h.order_count) AS mean_orders
  FROM u LEFT JOIN h ON u.customer_id = h.customer_id
  GROUP BY u.campaign_id
)
SELECT g.campaign_id, c.campaign_name, c.channel, c.targeting_strategy, c.objective,
       g.targeted_customers, g.returned_customers,
       CASE WHEN g.targeted_customers > 0 THEN round(g.returned_customers::DOUBLE / g.targeted_customers * 10000.0) / 10000.0 + 0.0 END AS return_rate,
       round(g.revenue::DOUBLE * 100.0) / 100.0 + 0.0 AS total_spend_by_retargeted,
       round(g.mean_revenue * 100.0) / 100.0 + 0.0 AS avg_spend_per_customer,
       round(g.mean_days * 100.0) / 100.0 + 0.0 AS avg_days_since_last_order,
       round(g.cost::DOUBLE * 100.0) / 100.0 + 0.0 AS total_retarget_cost,
       CASE WHEN g.cost > 0 THEN round(g.revenue::DOUBLE / g.cost::DOUBLE * 10000.0) / 10000.0 + 0.0 END AS retarget_roas,
       g.existing_customers_targeted,
       round(g.mean_orders * 100.0) / 100.0 + 0.0 AS avg_historical_orders
FROM g LEFT JOIN campaign_master c ON g.campaign_id = c.campaign_id
ORDER BY g.campaign_id NULLS LAST
