-- Revenue per year and month, ranked within the year.
WITH m AS (
  SELECT CAST(year(od.order_date) AS BIGINT) AS year, CAST(month(od.order_date) AS BIGINT) AS month,
         CAST(round(sum(CAST(p.unit_price AS DECIMAL(18,6)) * CAST(od.quantity AS DECIMAL(20,0))), 2) AS DOUBLE) AS revenue, CAST(sum(od.quantity) AS BIGINT) AS units
  FROM order_detail od JOIN product_dim p ON od.product_id = p.product_id
  GROUP BY 1, 2
)
SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY revenue DESC) AS BIGINT) AS month_rank FROM m
