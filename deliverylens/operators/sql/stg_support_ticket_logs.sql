-- Staged ticket status logs: unchanged.
SELECT log_id, ticket_id, status, status_datetime, agent_id FROM support_ticket_status_logs
