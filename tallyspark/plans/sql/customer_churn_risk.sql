-- Customers silent for more than three times their median gap between order days.
WITH days AS (
  SELECT DISTINCT customer_id, order_date FROM order_detail
), gaps AS (
  SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap FROM days
), per AS (
  SELECT customer_id, max(order_date) AS last_order, median(gap) AS usual_gap, count(gap) AS n,
         (SELECT max(order_date) FROM order_detail) - max(order_date) AS days_since_last
  FROM gaps GROUP BY customer_id
)
SELECT customer_id, first_name, last_name, country, last_order, days_since_last, usual_gap,
       days_since_last / usual_gap AS overdue_ratio
FROM per JOIN customer_dim USING (customer_id) LEFT JOIN country_dim USING (country_id)
WHERE n >= 2 AND days_since_last > 3 * usual_gap
