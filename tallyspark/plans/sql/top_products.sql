-- Ten best-selling products by rounded revenue, ties kept.
WITH t AS (
  SELECT od.product_id, CAST(round(sum(CAST(p.unit_price AS DECIMAL(18,6)) * CAST(od.quantity AS DECIMAL(20,0))), 2) AS DOUBLE) AS revenue, CAST(sum(od.quantity) AS BIGINT) AS units
  FROM order_detail od JOIN product_dim p ON od.product_id = p.product_id
  GROUP BY od.product_id
), k AS (SELECT *, CAST(rank() OVER (ORDER BY revenue DESC) AS BIGINT) AS rank FROM t)
SELECT k.product_id, p.product_name, k.revenue, k.units, k.rank
FROM k JOIN product_dim p ON k.product_id = p.product_id WHERE k.rank <= 10
