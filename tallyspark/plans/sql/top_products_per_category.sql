-- Five products with most units per category, ties kept.
WITH u AS (
  SELECT od.product_id, CAST(sum(od.quantity) AS BIGINT) AS units
  FROM order_detail od JOIN product_dim p ON od.product_id = p.product_id GROUP BY od.product_id
), k AS (
  SELECT c.category, u.product_id, p.product_name, u.units,
         CAST(rank() OVER (PARTITION BY p.category_id ORDER BY u.units DESC) AS BIGINT) AS rank
  FROM u JOIN product_dim p ON u.product_id = p.product_id JOIN category_dim c ON p.category_id = c.category_id
)
SELECT * FROM k WHERE rank <= 5
