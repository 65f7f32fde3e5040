-- Monthly cohort retention.
WITH cm AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM order_detail
), f AS (SELECT customer_id, min(month) AS cohort FROM cm GROUP BY customer_id), a AS (
  SELECT f.cohort AS cohort_month, CAST(date_diff('month', f.cohort, cm.month) AS BIGINT) AS months_since, count(*) AS active
  FROM cm JOIN f ON cm.customer_id = f.customer_id GROUP BY 1, 2
)
SELECT a.cohort_month, a.months_since, s.active AS cohort_size, a.active, CAST(a.active AS DOUBLE) / s.active AS retention
FROM a JOIN a s ON a.cohort_month = s.cohort_month AND s.months_since = 0
