-- Staged order status logs: unchanged.
SELECT log_id, order_id, status, status_datetime, updated_by FROM order_status_logs
