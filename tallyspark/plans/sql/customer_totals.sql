-- Spend per customer id, named by full name.
SELECT c.first_name || CASE WHEN c.last_name <> '' THEN ' ' || c.last_name ELSE '' END AS Name,
       CAST(round(sum(CAST(p.unit_price AS DECIMAL(18,6)) * CAST(od.quantity AS DECIMAL(20,0))), 2) AS DOUBLE) AS Total
FROM order_detail od JOIN customer_dim c ON od.customer_id = c.customer_id
JOIN product_dim p ON od.product_id = p.product_id
GROUP BY c.customer_id, c.first_name, c.last_name
