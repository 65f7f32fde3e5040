-- Every priced line of the counter account, 'Walkin Counter'.
WITH target AS (
  SELECT max(customer_id) AS customer_id FROM customer_dim
  WHERE first_name || CASE WHEN last_name <> '' THEN ' ' || last_name ELSE '' END = 'Walkin Counter'
)
SELECT 'Walkin Counter' AS Name, p.product_name AS ProductName,
       strftime(od.order_date, '%Y-%m-%d') AS OrderDate, p.unit_price AS ProductUnitPrice,
       od.quantity AS QuantityOrdered,
       CAST(round(CAST(p.unit_price AS DECIMAL(18,6)) * CAST(od.quantity AS DECIMAL(20,0)), 2) AS DOUBLE) AS Total
FROM order_detail od JOIN target t ON od.customer_id = t.customer_id
JOIN product_dim p ON od.product_id = p.product_id
