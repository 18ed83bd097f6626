with c as (select distinct interaction_id, campaign_id, customer_id, order_id, revenue from campaign_interactions where event_type = 'conversion'),
o as (select distinct order_id, customer_id, order_status, total_amount from order_transactions where order_id is not null),
times as (select order_id, count(*) as n from c group by order_id),
per_conversion as (
  select c.campaign_id, count(*) as conversions, count(*) filter (o.order_id is null) as no_order,
    count(*) filter (o.order_id is not null and o.order_status is distinct from 'completed') as not_completed,
    count(*) filter (o.order_id is not null and (o.customer_id = c.customer_id) is not true) as other_customer,
    coalesce(sum(c.revenue), 0)::decimal(28,2) as logged_revenue
  from c left join o using (order_id) group by all),
per_order as (
  select p.campaign_id, count(*) as named_orders, count(*) filter (t.n > 1) as shared_orders,
    coalesce(sum(o.total_amount) filter (o.order_status = 'completed'), 0)::decimal(28,2) as order_revenue
  from (select distinct campaign_id, order_id from c) p join o using (order_id) join times t using (order_id) group by all)
select a.campaign_id, conversions, no_order, not_completed, other_customer, coalesce(named_orders, 0) as named_orders,
  coalesce(shared_orders, 0) as shared_orders, logged_revenue, coalesce(order_revenue, 0)::decimal(28,2) as order_revenue
from per_conversion a left join per_order b on a.campaign_id is not distinct from b.campaign_id
