-- Funnel and return by campaign type and targeting strategy with subtotals.
WITH i AS (
  SELECT i.customer_id, i.event_type, i.ad_cost, i.revenue, c.campaign_type, c.targeting_strategy
  FROM campaign_interactions i JOIN campaign_master c ON i.campaign_id = c.campaign_id
)
SELECT CASE grouping(campaign_type, targeting_strategy) WHEN 0 THEN 'type_strategy' WHEN 1 THEN 'type' ELSE 'all' END AS level,
       campaign_type, targeting_strategy,
       count(DISTINCT customer_id) AS reached_customers,
       count(DISTINCT CASE WHEN event_type = 'conversion' THEN customer_id END) AS converting_customers,
       count(*) FILTER (WHERE event_type = 'conversion') AS conversions,
       sum(ad_cost)::DECIMAL(28,2) AS total_ad_cost,
       sum(CASE WHEN event_type = 'conversion' THEN revenue END)::DECIMAL(28,2) AS total_revenue,
       CASE WHEN sum(ad_cost) > 0 THEN sum(CASE WHEN event_type = 'conversion' THEN revenue END)::DOUBLE / sum(ad_cost)::DOUBLE END AS roas
FROM i GROUP BY ROLLUP (campaign_type, targeting_strategy)
