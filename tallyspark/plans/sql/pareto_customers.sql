-- Top spenders until their cumulative share reaches 80%.
WITH v AS (
  SELECT od.customer_id, max(od.order_date) AS last_order, count(DISTINCT od.order_date) AS frequency,
         sum(CAST(p.unit_price AS DECIMAL(18,6)) * CAST(od.quantity AS DECIMAL(20,0))) AS monetary
  FROM order_detail od JOIN product_dim p ON od.product_id = p.product_id GROUP BY od.customer_id
), c AS (
  SELECT customer_id, monetary,
         row_number() OVER (ORDER BY monetary DESC, customer_id) AS position,
         sum(monetary) OVER (ORDER BY monetary DESC, customer_id ROWS UNBOUNDED PRECEDING) AS cum,
         sum(monetary) OVER () AS total
  FROM v
)
SELECT position, customer_id, CAST(round(monetary, 2) AS DOUBLE) AS monetary, CAST(cum AS DOUBLE) / CAST(total AS DOUBLE) AS cum_share
FROM c WHERE cum - monetary < 0.8 * total
