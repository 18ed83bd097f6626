-- Final state of daily app usage per app version and device.
SELECT session_start::DATE AS session_day, app_version, device_type,
       count(*) AS sessions, count(DISTINCT customer_id) AS customers,
       avg(date_diff('second', session_start, session_end)) FILTER (WHERE session_end >= session_start) / 60.0 AS avg_minutes
FROM customer_app_sessions GROUP BY 1, 2, 3
