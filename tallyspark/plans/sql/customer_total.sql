-- The counter account's total spend; one row, nulls without lines.
WITH target AS (
  SELECT max(customer_id) AS customer_id FROM customer_dim
  WHERE first_name || CASE WHEN last_name <> '' THEN ' ' || last_name ELSE '' END = 'Walkin Counter'
), s AS (
  SELECT sum(CAST(p.unit_price AS DECIMAL(18,6)) * CAST(od.quantity AS DECIMAL(20,0))) AS total
  FROM order_detail od JOIN target t ON od.customer_id = t.customer_id
  JOIN product_dim p ON od.product_id = p.product_id
)
SELECT CASE WHEN total IS NOT NULL THEN 'Walkin Counter' END AS Name,
       CAST(round(total, 2) AS DOUBLE) AS Total FROM s
