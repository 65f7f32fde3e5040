-- Monthly revenue of first-month customers versus earlier customers.
WITH f AS (SELECT customer_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort FROM order_detail GROUP BY customer_id),
l AS (
  SELECT od.customer_id, CAST(date_trunc('month', od.order_date) AS DATE) AS month, CAST(p.unit_price AS DECIMAL(18,6)) * CAST(od.quantity AS DECIMAL(20,0)) AS amount
  FROM order_detail od JOIN product_dim p ON od.product_id = p.product_id
)
SELECT l.month, CAST(round(sum(CASE WHEN l.month = f.cohort THEN amount ELSE 0 END), 2) AS DOUBLE) AS new_revenue,
       CAST(round(sum(CASE WHEN l.month <> f.cohort THEN amount ELSE 0 END), 2) AS DOUBLE) AS returning_revenue
FROM l JOIN f ON l.customer_id = f.customer_id GROUP BY l.month
