-- Distinct ordering customers per month, first-time and returning.
WITH cm AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM order_detail
), f AS (SELECT customer_id, min(month) AS cohort FROM cm GROUP BY customer_id)
SELECT cm.month, count(*) AS active, count(*) FILTER (WHERE cm.month = f.cohort) AS new,
       count(*) - count(*) FILTER (WHERE cm.month = f.cohort) AS returning
FROM cm JOIN f ON cm.customer_id = f.customer_id GROUP BY cm.month
