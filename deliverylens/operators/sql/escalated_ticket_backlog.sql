-- Escalated tickets still unresolved at the end of each day.
WITH t AS (
  SELECT status_datetime::DATE AS day, status,
         coalesce(lag(status) OVER (PARTITION BY ticket_id ORDER BY status_datetime, status), 'resolved') AS before
  FROM support_ticket_status_logs
  WHERE status IN ('escalated', 'resolved') AND ticket_id IS NOT NULL AND status_datetime IS NOT NULL
),
d AS (
  SELECT day, count(*) FILTER (WHERE status = 'escalated') AS esc, count(*) FILTER (WHERE status = 'resolved') AS res
  FROM t WHERE status <> before GROUP BY day
),
cal AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM d)
SELECT cal.day, coalesce(d.esc, 0)::BIGINT AS newly_escalated, coalesce(d.res, 0)::BIGINT AS resolved,
       (sum(coalesce(d.esc, 0) - coalesce(d.res, 0)) OVER (ORDER BY cal.day))::BIGINT AS backlog
FROM cal LEFT JOIN d ON cal.day = d.day
