-- Order lines whose customer or product does not exist.
SELECT od.*, CASE WHEN c.customer_id IS NULL AND p.product_id IS NULL THEN 'both'
                  WHEN c.customer_id IS NULL THEN 'customer' ELSE 'product' END AS missing
FROM order_detail od
LEFT JOIN (SELECT DISTINCT customer_id FROM customer_dim) c ON od.customer_id = c.customer_id
LEFT JOIN (SELECT DISTINCT product_id FROM product_dim) p ON od.product_id = p.product_id
WHERE c.customer_id IS NULL OR p.product_id IS NULL
