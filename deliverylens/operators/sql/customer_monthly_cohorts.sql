-- Order retention by first-order month.
WITH a AS (
  SELECT DISTINCT customer_id, date_trunc('month', order_datetime) AS m
  FROM order_transactions WHERE customer_id IS NOT NULL AND order_datetime IS NOT NULL
),
c AS (SELECT customer_id, min(m) AS cohort_month FROM a GROUP BY customer_id),
x AS (
  SELECT c.cohort_month, date_diff('month', c.cohort_month, a.m)::INT AS month_offset, count(*) AS active_customers
  FROM a JOIN c ON a.customer_id = c.customer_id GROUP BY ALL
),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT x.cohort_month, x.month_offset, sz.cohort_size, x.active_customers,
       x.active_customers::DOUBLE / sz.cohort_size AS retention
FROM x JOIN sz ON x.cohort_month = sz.cohort_month
