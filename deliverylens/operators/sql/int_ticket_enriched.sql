-- Tickets with driver, restaurant and order attributes; one row per matching order row.
SELECT t.ticket_id, t.order_id, t.customer_id, t.driver_id, t.restaurant_id, t.issue_type,
       t.issue_sub_type, t.channel, t.opened_datetime, t.resolved_datetime,
       t.status AS ticket_status, t.csat_score, t.compensation_amount, t.resolved_by_agent_id,
       date_trunc('month', t.opened_datetime) AS opened_month,
       date_diff('minute', t.opened_datetime, t.resolved_datetime) AS resolution_time_min,
       d.vehicle_type, d.region AS driver_region, d.driver_rating,
       r.name AS restaurant_name, r.category AS restaurant_category, r.city AS restaurant_city,
       o.order_status, o.total_amount AS order_amount, o.delivery_zone
FROM support_tickets t
LEFT JOIN drivers_master d ON t.driver_id = d.driver_id
LEFT JOIN restaurants_master r ON t.restaurant_id = r.restaurant_id
LEFT JOIN order_transactions o ON t.order_id = o.order_id
