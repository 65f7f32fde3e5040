-- Units, revenue and share of the quarter per category and quarter.
WITH t AS (
  SELECT c.category, CAST(year(od.order_date) AS BIGINT) AS year, CAST(quarter(od.order_date) AS BIGINT) AS quarter,
         CAST(sum(od.quantity) AS BIGINT) AS units, sum(CAST(p.unit_price AS DECIMAL(18,6)) * CAST(od.quantity AS DECIMAL(20,0))) AS amount
  FROM order_detail od JOIN product_dim p ON od.product_id = p.product_id
  JOIN category_dim c ON p.category_id = c.category_id
  GROUP BY 1, 2, 3
)
SELECT category, year, quarter, units, CAST(round(amount, 2) AS DOUBLE) AS revenue,
       CAST(amount AS DOUBLE) / CAST(sum(amount) OVER (PARTITION BY year, quarter) AS DOUBLE) AS share
FROM t
