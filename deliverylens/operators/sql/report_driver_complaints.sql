-- Complaint mix, resolution and complaint rate per driver named on tickets.
WITH ti AS (
  SELECT t.*, date_trunc('month', t.opened_datetime) AS opened_month,
         date_diff('minute', t.opened_datetime, t.resolved_datetime) AS resolution_time_min
  FROM support_tickets t LEFT JOIN (SELECT order_id FROM order_transactions) o ON t.order_id = o.order_id
),
g AS (
  SELECT driver_id, count(*) AS total_complaints,
         count(*) FILTER (WHERE issue_type = 'rider') AS rider_complaints,
         count(*) FILTER (WHERE issue_type = 'delivery') AS delivery_complaints,
         count(*) FILTER (WHERE issue_sub_type = 'rude') AS rude_complaints,
         count(*) FILTER (WHERE issue_sub_type = 'no_mask') AS no_mask_complaints,
         count(*) FILTER (WHERE issue_sub_type = 'late') AS late_complaints,
         count(*) FILTER (WHERE issue_sub_type = 'not_delivered') AS not_delivered_complaints,
         round(avg(resolution_time_min) * 100.0) / 100.0 + 0.0 AS avg_resolution_time_min,
         round(avg(csat_score) * 100.0) / 100.0 + 0.0 AS avg_csat_after_complaint,
         sum(compensation_amount)::DECIMAL(28,2) AS total_compensation
  FROM ti WHERE driver_id IS NOT NULL GROUP BY driver_id
),
o AS (SELECT driver_id, count(*) AS total_orders FROM order_transactions WHERE driver_id IS NOT NULL GROUP BY driver_id)
SELECT g.driver_id, d.vehicle_type, d.region, d.driver_rating, d.active_status,
       g.total_complaints, g.rider_complaints, g.delivery_complaints, g.rude_complaints,
       g.no_mask_complaints, g.late_complaints, g.not_delivered_complaints,
       g.avg_resolution_time_min, g.avg_csat_after_complaint, g.total_compensation, o.total_orders,
       CASE WHEN o.total_orders > 0 THEN round(g.total_complaints::DOUBLE / o.total_orders * 10000.0) / 10000.0 + 0.0 ELSE 0.0 END AS complaint_to_order_ratio
FROM g LEFT JOIN drivers_master d ON g.driver_id = d.driver_id
LEFT JOIN o ON g.driver_id = o.driver_id
ORDER BY g.total_complaints DESC, g.driver_id
