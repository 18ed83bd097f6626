with o as (select distinct order_id, driver_id, order_datetime, total_amount from order_transactions where order_status = 'completed'),
logs as (select *, date_trunc('month', applied_date)::date as period from driver_incentive_logs),
paid as (
  select incentive_program, period, count(distinct driver_id) as drivers,
    coalesce(sum(bonus_amount) filter (bonus_qualified), 0)::decimal(28,2) as bonus_paid
  from logs group by all),
earned as (
  select d.incentive_program, d.period,
    coalesce(sum(total_amount) filter (date_trunc('month', order_datetime) = d.period), 0)::decimal(28,2) as revenue,
    coalesce(sum(total_amount) filter (date_trunc('month', order_datetime) is distinct from d.period), 0) as elsewhere
  from (select distinct incentive_program, period, driver_id from logs) d left join o using (driver_id) group by all)
select p.incentive_program, p.period, drivers, bonus_paid, revenue, elsewhere::double / 11 as revenue_per_other_month,
  case when bonus_paid > 0 then revenue::double / bonus_paid::double end as revenue_per_bonus
from paid p join earned e on p.incentive_program is not distinct from e.incentive_program and p.period is not distinct from e.period
