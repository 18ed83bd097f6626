-- Rows whose reference matches no parent row, per relation.
SELECT 'order_transactions' AS child_table, 'customer_id' AS child_column, 'customers_master' AS parent_table,
         count(*) FILTER (WHERE x.customer_id IS NULL) AS null_rows,
         count(*) FILTER (WHERE x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM customers_master WHERE customer_id IS NOT NULL)) AS orphan_rows,
         count(DISTINCT x.customer_id) FILTER (WHERE x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM customers_master WHERE customer_id IS NOT NULL)) AS orphan_keys
  FROM order_transactions x
UNION ALL
SELECT 'order_transactions' AS child_table, 'restaurant_id' AS child_column, 'restaurants_master' AS parent_table,
         count(*) FILTER (WHERE x.restaurant_id IS NULL) AS null_rows,
         count(*) FILTER (WHERE x.restaurant_id IS NOT NULL AND x.restaurant_id NOT IN (SELECT restaurant_id FROM restaurants_master WHERE restaurant_id IS NOT NULL)) AS orphan_rows,
         count(DISTINCT x.restaurant_id) FILTER (WHERE x.restaurant_id IS NOT NULL AND x.restaurant_id NOT IN (SELECT restaurant_id FROM restaurants_master WHERE restaurant_id IS NOT NULL)) AS orphan_keys
  FROM order_transactions x
UNION ALL
SELECT 'order_transactions' AS child_table, 'driver_id' AS child_column, 'drivers_master' AS parent_table,
         count(*) FILTER (WHERE x.driver_id IS NULL) AS null_rows,
         count(*) FILTER (WHERE x.driver_id IS NOT NULL AND x.driver_id NOT IN (SELECT driver_id FROM drivers_master WHERE driver_id IS NOT NULL)) AS orphan_rows,
         count(DISTINCT x.driver_id) FILTER (WHERE x.driver_id IS NOT NULL AND x.driver_id NOT IN (SELECT driver_id FROM drivers_master WHERE driver_id IS NOT NULL)) AS orphan_keys
  FROM order_transactions x
UNION ALL
SELECT 'order_status_logs' AS child_table, 'order_id' AS child_column, 'order_transactions' AS parent_table,
         count(*) FILTER (WHERE x.order_id IS NULL) AS null_rows,
         count(*) FILTER (WHERE x.order_id IS NOT NULL AND x.order_id NOT IN (SELECT order_id FROM order_transactions WHERE order_id IS NOT NULL)) AS orphan_rows,
         count(DISTINCT x.order_id) FILTER (WHERE x.order_id IS NOT NULL AND x.order_id NOT IN (SELECT order_id FROM order_transactions WHERE order_id IS NOT NULL)) AS orphan_keys
  FROM order_status_logs x
UNION ALL
SELECT 'support_tickets' AS child_table, 'order_id' AS child_column, 'order_transactions' AS parent_table,
         count(*) FILTER (WHERE x.order_id IS NULL) AS null_rows,
         count(*) FILTER (WHERE x.order_id IS NOT NULL AND x.order_id NOT IN (SELECT order_id FROM order_transactions WHERE order_id IS NOT NULL)) AS orphan_rows,
         count(DISTINCT x.order_id) FILTER (WHERE x.order_id IS NOT NULL AND x.order_id NOT IN (SELECT order_id FROM order_transactions WHERE order_id IS NOT NULL)) AS orphan_keys
  FROM support_tickets x
UNION ALL
SELECT 'campaign_interactions' AS child_table, 'order_id' AS child_column, 'order_transactions' AS parent_table,
         count(*) FILTER (WHERE x.order_id IS NULL) AS null_rows,
         count(*) FILTER (WHERE x.order_id IS NOT NULL AND x.order_id NOT IN (SELECT order_id FROM order_transactions WHERE order_id IS NOT NULL)) AS orphan_rows,
         count(DISTINCT x.order_id) FILTER (WHERE x.order_id IS NOT NULL AND x.order_id NOT IN (SELECT order_id FROM order_transactions WHERE order_id IS NOT NULL)) AS orphan_keys
  FROM campaign_interactions x
UNION ALL
SELECT 'support_tickets' AS child_table, 'customer_id' AS child_column, 'customers_master' AS parent_table,
         count(*) FILTER (WHERE x.customer_id IS NULL) AS null_rows,
         count(*) FILTER (WHERE x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM customers_master WHERE customer_id IS NOT NULL)) AS orphan_rows,
         count(DISTINCT x.customer_id) FILTER (WHERE x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM customers_master WHERE customer_id IS NOT NULL)) AS orphan_keys
  FROM support_tickets x
UNION ALL
SELECT 'support_tickets' AS child_table, 'driver_id' AS child_column, 'drivers_master' AS parent_table,
         count(*) FILTER (WHERE x.driver_id IS NULL) AS null_rows,
         count(*) FILTER (WHERE x.driver_id IS NOT NULL AND x.driver_id NOT IN (SELECT driver_id FROM drivers_master WHERE driver_id IS NOT NULL)) AS orphan_rows,
         count(DISTINCT x.driver_id) FILTER (WHERE x.driver_id IS NOT NULL AND x.driver_id NOT IN (SELECT driver_id FROM drivers_master WHERE driver_id IS NOT NULL)) AS orphan_keys
  FROM support_tickets x
UNION ALL
SELECT 'support_tickets' AS child_table, 'restaurant_id' AS child_column, 'restaurants_master' AS parent_table,
         count(*) FILTER (WHERE x.restaurant_id IS NULL) AS null_rows,
         count(*) FILTER (WHERE x.restaurant_id IS NOT NULL AND x.restaurant_id NOT IN (SELECT restaurant_id FROM restaurants_master WHERE restaurant_id IS NOT NULL)) AS orphan_rows,
         count(DISTINCT x.restaurant_id) FILTER (WHERE x.restaurant_id IS NOT NULL AND x.restaurant_id NOT IN (SELECT restaurant_id FROM restaurants_master WHERE restaurant_id IS NOT NULL)) AS orphan_keys
  FROM support_tickets x
UNION ALL
SELECT 'support_ticket_status_logs' AS child_table, 'ticket_id' AS child_column, 'support_tickets' AS parent_table,
         count(*) FILTER (WHERE x.ticket_id IS NULL) AS null_rows,
         count(*) FILTER (WHERE x.ticket_id IS NOT NULL AND x.ticket_id NOT IN (SELECT ticket_id FROM support_tickets WHERE ticket_id IS NOT NULL)) AS orphan_rows,
         count(DISTINCT x.ticket_id) FILTER (WHERE x.ticket_id IS NOT NULL AND x.ticket_id NOT IN (SELECT ticket_id FROM support_tickets WHERE ticket_id IS NOT NULL)) AS orphan_keys
  FROM support_ticket_status_logs x
UNION ALL
SELECT 'campaign_interactions' AS child_table, 'campaign_id' AS child_column, 'campaign_master' AS parent_table,
         count(*) FILTER (WHERE x.campaign_id IS NULL) AS null_rows,
         count(*) FILTER (WHERE x.campaign_id IS NOT NULL AND x.campaign_id NOT IN (SELECT campaign_id FROM campaign_master WHERE campaign_id IS NOT NULL)) AS orphan_rows,
         count(DISTINCT x.campaign_id) FILTER (WHERE x.campaign_id IS NOT NULL AND x.campaign_id NOT IN (SELECT campaign_id FROM campaign_master WHERE campaign_id IS NOT NULL)) AS orphan_keys
  FROM campaign_interactions x
UNION ALL
SELECT 'campaign_interactions' AS child_table, 'customer_id' AS child_column, 'customers_master' AS parent_table,
         count(*) FILTER (WHERE x.customer_id IS NULL) AS null_rows,
         count(*) FILTER (WHERE x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM customers_master WHERE customer_id IS NOT NULL)) AS orphan_rows,
         count(DISTINCT x.customer_id) FILTER (WHERE x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM customers_master WHERE customer_id IS NOT NULL)) AS orphan_keys
  FROM campaign_interactions x
UNION ALL
SELECT 'campaign_interactions' AS child_table, 'session_id' AS child_column, 'customer_app_sessions' AS parent_table,
         count(*) FILTER (WHERE x.session_id IS NULL) AS null_rows,
         count(*) FILTER (WHERE x.session_id IS NOT NULL AND x.session_id NOT IN (SELECT session_id FROM customer_app_sessions WHERE session_id IS NOT NULL)) AS orphan_rows,
         count(DISTINCT x.session_id) FILTER (WHERE x.session_id IS NOT NULL AND x.session_id NOT IN (SELECT session_id FROM customer_app_sessions WHERE session_id IS NOT NULL)) AS orphan_keys
  FROM campaign_interactions x
UNION ALL
SELECT 'driver_incentive_logs' AS child_table, 'driver_id' AS child_column, 'drivers_master' AS parent_table,
         count(*) FILTER (WHERE x.driver_id IS NULL) AS null_rows,
         count(*) FILTER (WHERE x.driver_id IS NOT NULL AND x.driver_id NOT IN (SELECT driver_id FROM drivers_master WHERE driver_id IS NOT NULL)) AS orphan_rows,
         count(DISTINCT x.driver_id) FILTER (WHERE x.driver_id IS NOT NULL AND x.driver_id NOT IN (SELECT driver_id FROM drivers_master WHERE driver_id IS NOT NULL)) AS orphan_keys
  FROM driver_incentive_logs x
UNION ALL
SELECT 'customer_app_sessions' AS child_table, 'customer_id' AS child_column, 'customers_master' AS parent_table,
         count(*) FILTER (WHERE x.customer_id IS NULL) AS null_rows,
         count(*) FILTER (WHERE x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM customers_master WHERE customer_id IS NOT NULL)) AS orphan_rows,
         count(DISTINCT x.customer_id) FILTER (WHERE x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM customers_master WHERE customer_id IS NOT NULL)) AS orphan_keys
  FROM customer_app_sessions x
