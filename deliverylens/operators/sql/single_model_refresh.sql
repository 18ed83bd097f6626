-- The staged app sessions rebuilt as a table and read back.
SELECT session_id, customer_id, session_start, session_end, device_type, os_version,
       app_version, location,
       date_diff('minute', session_start, session_end) AS session_duration_min
FROM customer_app_sessions
