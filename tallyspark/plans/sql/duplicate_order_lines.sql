-- Customer, product, date and quantity held by several order lines.
SELECT customer_id, product_id, order_date, quantity, count(*) AS copies,
       array_agg(order_id ORDER BY order_id) AS order_ids
FROM order_detail GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2
