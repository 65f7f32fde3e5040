-- The ad-hoc example: lines and units per category for lines of at least 5 units.
SELECT c.category, count(*) AS lines, sum(od.quantity) AS units
FROM order_detail od
JOIN product_dim p ON od.product_id = p.product_id
JOIN category_dim c ON p.category_id = c.category_id
WHERE od.quantity >= 5
GROUP BY c.category
