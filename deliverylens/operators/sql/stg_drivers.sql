-- Staged drivers: source columns unchanged.
SELECT driver_id, join_date, vehicle_type, region, active_status, driver_rating, bonus_tier
FROM drivers_master
