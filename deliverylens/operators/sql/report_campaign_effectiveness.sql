-- Campaign funnel and unit costs per campaign and month.
WITH m AS (
  SELECT campaign_id, date_trunc('month', interaction_datetime) AS report_month,
         count(*) FILTER (WHERE event_type = 'impression') AS impressions,
         count(*) FILTER (WHERE event_type = 'click') AS clicks,
         count(*) FILTER (WHERE event_type = 'conversion') AS conversions,
         sum(ad_cost) AS cost,
         sum(CASE WHEN event_type = 'conversion' THEN revenue END) AS revenue,
         count(DISTINCT customer_id) AS unique_customers,
         count(DISTINCT CASE WHEN is_new_customer THEN customer_id END) AS new_customers,
         count(DISTINCT CASE WHEN event_type = 'conversion' THEN customer_id END) AS converting_customers
  FROM campaign_interactions GROUP BY ALL
)
SELECT m.campaign_id, c.campaign_name, c.campaign_type, c.objective, c.channel, c.budget,
       c.cost_model, c.targeting_strategy, m.report_month, m.impressions, m.clicks, m.conversions,
       round(m.cost::DOUBLE * 100.0) / 100.0 + 0.0 AS total_ad_cost,
       round(m.revenue::DOUBLE * 100.0) / 100.0 + 0.0 AS total_revenue,
       m.unique_customers, m.new_customers, m.converting_customers,
       CASE WHEN m.impressions > 0 THEN round(m.clicks::DOUBLE / m.impressions * 10000.0) / 10000.0 + 0.0 ELSE 0.0 END AS ctr,
       CASE WHEN m.clicks > 0 THEN round(m.conversions::DOUBLE / m.clicks * 10000.0) / 10000.0 + 0.0 ELSE 0.0 END AS cvr,
       CASE WHEN m.converting_customers > 0 THEN round(m.cost::DOUBLE / m.converting_customers * 100.0) / 100.0 + 0.0 END AS cpa,
       CASE WHEN m.cost > 0 THEN round(m.revenue::DOUBLE / m.cost::DOUBLE * 10000.0) / 10000.0 + 0.0 END AS roas,
       CASE WHEN m.impressions > 0 THEN round(m.cost::DOUBLE / m.impressions * 1000.0 * 100.0) / 100.0 + 0.0 END AS cpm,
       CASE WHEN m.clicks > 0 THEN round(m.cost::DOUBLE / m.clicks * 100.0) / 100.0 + 0.0 END AS cpc
FROM m LEFT JOIN campaign_master c ON m.campaign_id = c.campaign_id
ORDER BY m.campaign_id NULLS LAST, m.report_month NULLS LAST
