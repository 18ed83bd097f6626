with o as (
  select distinct order_id, delivery_zone as zone, order_datetime as a, delivery_datetime as b
  from order_transactions where order_status = 'completed' and delivery_datetime > order_datetime),
-- An order's share of each day on which it is open.
parts as (
  select zone, d::date as day, greatest(a, d) as a, b
  from (select *, unnest(generate_series(date_trunc('day', a)::timestamp, b, interval 1 day)) as d from o) where d < b),
changes as (
  select zone, day, moment, sum(n) as n from (
    select zone, day, a as moment, 1 as n from parts
    union all select zone, day, b, -1 from parts where b < day + interval 1 day)
  group by all),
running as (select *, sum(n) over (partition by zone, day order by moment) as open_orders from changes)
select zone as delivery_zone, day, max(open_orders)::bigint as peak_open_orders, arg_min(moment, (-open_orders, moment)) as peak_at
from running group by all
