-- Rows in, distinct IDs out and copies removed for the four event sources.
SELECT source_name, rows_in, rows_out, rows_in - rows_out AS copies_removed FROM (
  SELECT 'order_transactions' AS source_name, count(*) AS rows_in, count(DISTINCT order_id) + max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) AS rows_out FROM order_transactions
  UNION ALL
  SELECT 'order_status_logs', count(*), count(DISTINCT log_id) + max(CASE WHEN log_id IS NULL THEN 1 ELSE 0 END) FROM order_status_logs
  UNION ALL
  SELECT 'support_ticket_status_logs', count(*), count(DISTINCT log_id) + max(CASE WHEN log_id IS NULL THEN 1 ELSE 0 END) FROM support_ticket_status_logs
  UNION ALL
  SELECT 'campaign_interactions', count(*), count(DISTINCT interaction_id) + max(CASE WHEN interaction_id IS NULL THEN 1 ELSE 0 END) FROM campaign_interactions
)
