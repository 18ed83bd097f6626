-- Records whose timestamps run backwards, one row per record and rule.
SELECT source_name, record_id, rule, min(event_time) AS event_time FROM (
  SELECT 'order_transactions' AS source_name, order_id AS record_id, 'pickup_before_order' AS rule, pickup_datetime AS event_time
  FROM order_transactions WHERE pickup_datetime < order_datetime
  UNION ALL
  SELECT 'order_transactions', order_id, 'delivery_before_pickup', delivery_datetime
  FROM order_transactions WHERE delivery_datetime < pickup_datetime
  UNION ALL
  SELECT 'support_tickets', ticket_id, 'resolved_before_opened', resolved_datetime
  FROM support_tickets WHERE resolved_datetime < opened_datetime
  UNION ALL
  SELECT 'customer_app_sessions', session_id, 'session_end_before_start', session_end
  FROM customer_app_sessions WHERE session_end < session_start
) GROUP BY ALL
