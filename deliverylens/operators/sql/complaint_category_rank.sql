-- Complaint categories ranked within each opened month.
WITH c AS (
  SELECT date_trunc('month', opened_datetime) AS report_month, issue_type, issue_sub_type, count(*) AS tickets
  FROM support_tickets GROUP BY ALL
)
SELECT report_month, issue_type, issue_sub_type, tickets,
       tickets::DOUBLE / sum(tickets) OVER (PARTITION BY report_month) AS share,
       (dense_rank() OVER (PARTITION BY report_month ORDER BY tickets DESC))::INT AS category_rank
FROM c
