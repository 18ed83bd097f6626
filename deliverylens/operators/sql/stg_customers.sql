-- Staged customers: source columns with status renamed.
SELECT customer_id, signup_date, customer_segment, status AS customer_status,
       referral_source, birth_year, gender, preferred_device
FROM customers_master
