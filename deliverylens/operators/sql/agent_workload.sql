-- Tickets resolved, speed and compensation per agent and resolved month.
SELECT resolved_by_agent_id AS agent_id, date_trunc('month', resolved_datetime) AS resolved_month,
       count(*) AS tickets_resolved,
       avg(date_diff('minute', opened_datetime, resolved_datetime)) AS avg_resolution_min,
       sum(compensation_amount)::DECIMAL(28,2) AS total_compensation,
       avg(csat_score) AS avg_csat
FROM support_tickets WHERE resolved_by_agent_id IS NOT NULL GROUP BY 1, 2
