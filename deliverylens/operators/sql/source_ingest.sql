-- Row and column counts of the eleven raw sources.
SELECT source_name, row_count, column_count FROM (
  SELECT 'customers_master' AS source_name, count(*) AS row_count, 8 AS column_count FROM customers_master
  UNION ALL SELECT 'drivers_master', count(*), 7 FROM drivers_master
  UNION ALL SELECT 'restaurants_master', count(*), 7 FROM restaurants_master
  UNION ALL SELECT 'campaign_master', count(*), 11 FROM campaign_master
  UNION ALL SELECT 'order_transactions', count(*), 13 FROM order_transactions
  UNION ALL SELECT 'order_status_logs', count(*), 5 FROM order_status_logs
  UNION ALL SELECT 'support_tickets', count(*), 14 FROM support_tickets
  UNION ALL SELECT 'support_ticket_status_logs', count(*), 5 FROM support_ticket_status_logs
  UNION ALL SELECT 'campaign_interactions', count(*), 12 FROM campaign_interactions
  UNION ALL SELECT 'driver_incentive_logs', count(*), 9 FROM driver_incentive_logs
  UNION ALL SELECT 'customer_app_sessions', count(*), 8 FROM customer_app_sessions
)
