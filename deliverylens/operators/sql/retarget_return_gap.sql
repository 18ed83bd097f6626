-- Last order before and first order after each retargeted customer's first touch.
WITH t AS (
  SELECT campaign_id, customer_id, min(interaction_datetime) AS first_touch
  FROM campaign_interactions
  WHERE campaign_id IN (SELECT campaign_id FROM campaign_master WHERE campaign_type = 'retargeting')
  GROUP BY campaign_id, customer_id
),
x AS (
  SELECT t.campaign_id, t.customer_id, t.first_touch,
         max(o.order_datetime) FILTER (WHERE o.order_datetime < t.first_touch) AS lb,
         min(o.order_datetime) FILTER (WHERE o.order_datetime >= t.first_touch) AS fa
  FROM t LEFT JOIN order_transactions o ON o.customer_id = t.customer_id
  GROUP BY t.campaign_id, t.customer_id, t.first_touch
)
SELECT campaign_id, customer_id, first_touch, lb AS last_order_before, fa AS first_order_after,
       date_diff('day', lb, fa) AS gap_days, fa IS NOT NULL AS returned
FROM x
