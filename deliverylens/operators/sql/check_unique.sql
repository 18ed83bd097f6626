-- Order IDs found on more than one order row.
SELECT order_id AS unique_field, count(*) AS n_records
FROM order_transactions WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
