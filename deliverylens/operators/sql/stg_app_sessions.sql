-- Staged app sessions plus session minutes.
SELECT session_id, customer_id, session_start, session_end, device_type, os_version,
       app_version, location,
       date_diff('minute', session_start, session_end) AS session_duration_min
FROM customer_app_sessions
