-- Each incentive record with its driver's job acceptance in the record's month versus other months.
WITH p AS (
  SELECT order_id,
         min(status_datetime) FILTER (WHERE status = 'created') AS created_at,
         min(status_datetime) FILTER (WHERE status = 'accepted') AS accepted_at
  FROM order_status_logs GROUP BY order_id
),
a AS (
  SELECT order_id, driver_id, min(order_datetime) AS order_datetime
  FROM order_transactions WHERE driver_id IS NOT NULL GROUP BY order_id, driver_id
),
m AS (
  SELECT a.driver_id, date_trunc('month', a.order_datetime) AS period,
         count(*) AS logged, count(p.accepted_at) AS accepted,
         sum(date_diff('minute', p.created_at, p.accepted_at)) AS min_sum,
         count(date_diff('minute', p.created_at, p.accepted_at)) AS min_n
  FROM a JOIN p ON a.order_id = p.order_id GROUP BY 1, 2
),
d AS (
  SELECT driver_id, sum(logged) AS logged_all, sum(accepted) AS accepted_all,
         sum(min_sum) AS min_sum_all, sum(min_n) AS min_n_all
  FROM m GROUP BY driver_id
),
l AS (
  SELECT log_id, any_value(driver_id) AS driver_id, any_value(incentive_program) AS incentive_program,
         any_value(applied_date) AS applied_date
  FROM driver_incentive_logs GROUP BY log_id
),
j AS (
  SELECT l.*, coalesce(m.logged, 0) AS lg, coalesce(m.accepted, 0) AS ac, m.min_sum, m.min_n,
         coalesce(d.logged_all, 0) AS lg_all, coalesce(d.accepted_all, 0) AS ac_all, d.min_sum_all, d.min_n_all
  FROM l
  LEFT JOIN m ON l.driver_id = m.driver_id AND date_trunc('month', l.applied_date)::TIMESTAMP = m.period
  LEFT JOIN d ON l.driver_id = d.driver_id
)
SELECT log_id, driver_id, incentive_program, applied_date,
       lg::BIGINT AS orders_in_period,
       CASE WHEN lg <> 0 THEN ac::DOUBLE / lg END AS acceptance_rate_in_period,
       CASE WHEN min_n <> 0 THEN min_sum::DOUBLE / min_n END AS avg_acceptance_min_in_period,
       (lg_all - lg)::BIGINT AS orders_other_months,
       CASE WHEN lg_all - lg <> 0 THEN (ac_all - ac)::DOUBLE / (lg_all - lg) END AS acceptance_rate_other_months,
       CASE WHEN coalesce(min_n_all, 0) - coalesce(min_n, 0) <> 0
            THEN (min_sum_all - coalesce(min_sum, 0))::DOUBLE / (coalesce(min_n_all, 0) - coalesce(min_n, 0)) END
         AS avg_acceptance_min_other_months
FROM j
