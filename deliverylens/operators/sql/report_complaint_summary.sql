-- Ticket volume, resolution and compensation per opened month and issue.
WITH ti AS (
  SELECT t.*, date_trunc('month', t.opened_datetime) AS opened_month,
         date_diff('minute', t.opened_datetime, t.resolved_datetime) AS resolution_time_min
  FROM support_tickets t LEFT JOIN (SELECT order_id FROM order_transactions) o ON t.order_id = o.order_id
)
SELECT opened_month AS report_month, issue_type, issue_sub_type,
       count(*) AS total_tickets,
       count(*) FILTER (WHERE status = 'resolved') AS resolved_tickets,
       count(*) FILTER (WHERE status <> 'resolved') AS unresolved_tickets,
       round(avg(resolution_time_min) * 100.0) / 100.0 + 0.0 AS avg_resolution_time_min,
       min(resolution_time_min) AS min_resolution_time_min,
       max(resolution_time_min) AS max_resolution_time_min,
       sum(compensation_amount)::DECIMAL(28,2) AS total_compensation,
       round(sum(compensation_amount)::DOUBLE / count(compensation_amount) * 100.0) / 100.0 + 0.0 AS avg_compensation,
       round(avg(csat_score) * 100.0) / 100.0 + 0.0 AS avg_csat_score,
       count(DISTINCT customer_id) AS unique_customers,
       count(DISTINCT driver_id) AS unique_drivers_involved,
       count(DISTINCT restaurant_id) AS unique_restaurants_involved
FROM ti GROUP BY ALL
ORDER BY report_month NULLS LAST, issue_type NULLS LAST, issue_sub_type NULLS LAST
