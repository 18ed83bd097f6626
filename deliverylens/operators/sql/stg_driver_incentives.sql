-- Staged incentive records: unchanged.
SELECT log_id, driver_id, incentive_program, bonus_amount, applied_date, delivery_target,
       actual_deliveries, bonus_qualified, region
FROM driver_incentive_logs
