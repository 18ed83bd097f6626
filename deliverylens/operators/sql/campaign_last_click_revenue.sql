with o as (select distinct order_id, customer_id, order_datetime, total_amount from order_transactions where order_status = 'completed'),
clicks as (select distinct interaction_id, campaign_id, customer_id, interaction_datetime from campaign_interactions where event_type = 'click'),
credited as (
  select o.order_id, arg_max(c.campaign_id, (c.interaction_datetime, c.interaction_id)) as campaign_id
  from o join clicks c on c.customer_id = o.customer_id and c.interaction_datetime <= o.order_datetime
  group by o.order_id)
select c.campaign_id, date_trunc('month', o.order_datetime)::timestamp as order_month,
  count(*) as orders, count(distinct o.customer_id) as customers, sum(o.total_amount)::decimal(28,2) as revenue
from o left join credited c using (order_id) group by all
