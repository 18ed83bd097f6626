-- Retargeted customers ordering in each month after first touch.
WITH t AS (
  SELECT campaign_id, customer_id, min(interaction_datetime) AS first_touch
  FROM campaign_interactions
  WHERE campaign_id IN (SELECT campaign_id FROM campaign_master WHERE campaign_type = 'retargeting')
  GROUP BY campaign_id, customer_id
),
x AS (
  SELECT t.campaign_id, t.customer_id,
         date_diff('month', date_trunc('month', t.first_touch), date_trunc('month', o.order_datetime))::INT AS m
  FROM t JOIN order_transactions o ON o.customer_id = t.customer_id
),
c AS (SELECT campaign_id, count(*) AS cohort_customers FROM t GROUP BY campaign_id)
SELECT x.campaign_id, x.m AS months_since_touch, c.cohort_customers,
       count(DISTINCT x.customer_id) AS active_customers,
       count(DISTINCT x.customer_id)::DOUBLE / c.cohort_customers AS retention_rate
FROM x JOIN c ON x.campaign_id = c.campaign_id
WHERE x.m >= 0
GROUP BY x.campaign_id, x.m, c.cohort_customers
