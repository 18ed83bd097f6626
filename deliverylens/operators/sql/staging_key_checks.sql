-- The 23 key checks on the staging tables.
SELECT table_name, column_name, check_name, failures, failures = 0 AS passed FROM (
  SELECT 'stg_customers' AS table_name, 'customer_id' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT customer_id FROM customers_master WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'stg_customers', 'customer_id', 'not_null', (SELECT count(*) FROM customers_master WHERE customer_id IS NULL)
  UNION ALL SELECT 'stg_drivers' AS table_name, 'driver_id' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT driver_id FROM drivers_master WHERE driver_id IS NOT NULL GROUP BY driver_id HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'stg_drivers', 'driver_id', 'not_null', (SELECT count(*) FROM drivers_master WHERE driver_id IS NULL)
  UNION ALL SELECT 'stg_restaurants' AS table_name, 'restaurant_id' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT restaurant_id FROM restaurants_master WHERE restaurant_id IS NOT NULL GROUP BY restaurant_id HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'stg_restaurants', 'restaurant_id', 'not_null', (SELECT count(*) FROM restaurants_master WHERE restaurant_id IS NULL)
  UNION ALL SELECT 'stg_orders' AS table_name, 'order_id' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT order_id FROM order_transactions WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'stg_orders', 'order_id', 'not_null', (SELECT count(*) FROM order_transactions WHERE order_id IS NULL)
  UNION ALL SELECT 'stg_orders', 'customer_id', 'not_null', (SELECT count(*) FROM order_transactions WHERE customer_id IS NULL)
  UNION ALL SELECT 'stg_order_status_logs' AS table_name, 'log_id' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT log_id FROM order_status_logs WHERE log_id IS NOT NULL GROUP BY log_id HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'stg_order_status_logs', 'log_id', 'not_null', (SELECT count(*) FROM order_status_logs WHERE log_id IS NULL)
  UNION ALL SELECT 'stg_campaigns' AS table_name, 'campaign_id' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT campaign_id FROM campaign_master WHERE campaign_id IS NOT NULL GROUP BY campaign_id HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'stg_campaigns', 'campaign_id', 'not_null', (SELECT count(*) FROM campaign_master WHERE campaign_id IS NULL)
  UNION ALL SELECT 'stg_campaign_interactions' AS table_name, 'interaction_id' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT interaction_id FROM campaign_interactions WHERE interaction_id IS NOT NULL GROUP BY interaction_id HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'stg_campaign_interactions', 'interaction_id', 'not_null', (SELECT count(*) FROM campaign_interactions WHERE interaction_id IS NULL)
  UNION ALL SELECT 'stg_support_tickets' AS table_name, 'ticket_id' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT ticket_id FROM support_tickets WHERE ticket_id IS NOT NULL GROUP BY ticket_id HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'stg_support_tickets', 'ticket_id', 'not_null', (SELECT count(*) FROM support_tickets WHERE ticket_id IS NULL)
  UNION ALL SELECT 'stg_support_ticket_logs' AS table_name, 'log_id' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT log_id FROM support_ticket_status_logs WHERE log_id IS NOT NULL GROUP BY log_id HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'stg_support_ticket_logs', 'log_id', 'not_null', (SELECT count(*) FROM support_ticket_status_logs WHERE log_id IS NULL)
  UNION ALL SELECT 'stg_driver_incentives' AS table_name, 'log_id' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT log_id FROM driver_incentive_logs WHERE log_id IS NOT NULL GROUP BY log_id HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'stg_driver_incentives', 'log_id', 'not_null', (SELECT count(*) FROM driver_incentive_logs WHERE log_id IS NULL)
  UNION ALL SELECT 'stg_app_sessions' AS table_name, 'session_id' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT session_id FROM customer_app_sessions WHERE session_id IS NOT NULL GROUP BY session_id HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'stg_app_sessions', 'session_id', 'not_null', (SELECT count(*) FROM customer_app_sessions WHERE session_id IS NULL)
)
