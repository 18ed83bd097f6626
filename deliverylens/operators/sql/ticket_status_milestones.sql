-- Per ticket: opening, escalation and resolution milestones from the log.
WITH p AS (
  SELECT ticket_id,
         min(status_datetime) FILTER (WHERE status = 'open') AS opened_at,
         min(status_datetime) FILTER (WHERE status = 'escalated') AS escalated_at,
         max(status_datetime) FILTER (WHERE status = 'resolved') AS resolved_at,
         count(*) FILTER (WHERE status = 'resolved') AS nres,
         count(DISTINCT agent_id) AS agents
  FROM support_ticket_status_logs GROUP BY ticket_id
)
SELECT ticket_id, opened_at, escalated_at, resolved_at, escalated_at IS NOT NULL AS escalated,
       date_diff('minute', opened_at, escalated_at) AS minutes_to_escalate,
       date_diff('minute', opened_at, resolved_at) AS minutes_to_resolve,
       nres = 0 AS still_open, agents,
       ticket_id IN (SELECT ticket_id FROM support_tickets) AS in_tickets
FROM p
