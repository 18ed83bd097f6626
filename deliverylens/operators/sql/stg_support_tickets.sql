-- Staged tickets: status renamed, month bucket and resolution minutes.
SELECT ticket_id, order_id, customer_id, driver_id, restaurant_id, issue_type, issue_sub_type,
       channel, opened_datetime, resolved_datetime, status AS ticket_status, csat_score,
       compensation_amount, resolved_by_agent_id,
       date_trunc('month', opened_datetime) AS opened_month,
       date_diff('minute', opened_datetime, resolved_datetime) AS resolution_time_min
FROM support_tickets
