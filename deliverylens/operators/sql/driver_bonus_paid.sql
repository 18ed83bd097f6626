-- Bonus offered and paid per driver and program.
SELECT driver_id, incentive_program, count(*) AS records,
       count(*) FILTER (WHERE bonus_qualified) AS qualified_records,
       coalesce(sum(CASE WHEN bonus_qualified THEN bonus_amount END), 0)::DECIMAL(28,2) AS bonus_paid,
       sum(bonus_amount)::DECIMAL(28,2) AS bonus_offered
FROM driver_incentive_logs GROUP BY ALL
