-- Final state of hourly ticket status flow.
WITH l AS (SELECT DISTINCT * FROM support_ticket_status_logs)
SELECT date_trunc('hour', status_datetime) AS window_start,
       count(DISTINCT CASE WHEN status = 'open' THEN ticket_id END) AS opened,
       count(DISTINCT CASE WHEN status = 'escalated' THEN ticket_id END) AS escalated,
       count(DISTINCT CASE WHEN status = 'resolved' THEN ticket_id END) AS resolved,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN ('open', 'escalated', 'resolved')) AS other_status
FROM l GROUP BY 1
