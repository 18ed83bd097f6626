with k as (select distinct campaign_id, campaign_name, targeting_strategy from campaign_master where campaign_type = 'retargeting'),
targets as (
  select campaign_id, customer_id, min(interaction_datetime) as touch
  from campaign_interactions where campaign_id in (select campaign_id from k) group by all),
judged as (
  select t.campaign_id,
    exists (from order_transactions o where o.customer_id = t.customer_id and o.order_datetime < t.touch) as before,
    exists (from order_transactions o where o.customer_id = t.customer_id and o.order_datetime >= t.touch) as after
  from targets t)
select campaign_id, campaign_name, targeting_strategy, count(*) as targeted_customers,
  count(*) filter (before) as previous_customers, count(*) filter (before and after) as returned_customers,
  count(*) filter (before and after) / nullif(count(*) filter (before), 0) as return_rate
from judged join k using (campaign_id) group by all
