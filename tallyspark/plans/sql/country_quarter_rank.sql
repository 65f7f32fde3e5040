-- Dense rank of countries within their region per quarter.
WITH t AS (
  SELECT r.region, co.country, CAST(year(od.order_date) AS BIGINT) AS year, CAST(quarter(od.order_date) AS BIGINT) AS quarter,
         CAST(round(sum(CAST(p.unit_price AS DECIMAL(18,6)) * CAST(od.quantity AS DECIMAL(20,0))), 0) AS DOUBLE) AS total
  FROM order_detail od JOIN product_dim p ON od.product_id = p.product_id
  JOIN customer_dim c ON od.customer_id = c.customer_id
  JOIN country_dim co ON c.country_id = co.country_id
  JOIN region_dim r ON co.region_id = r.region_id
  GROUP BY 1, 2, 3, 4
)
SELECT *, CAST(dense_rank() OVER (PARTITION BY region, year, quarter ORDER BY total DESC) AS BIGINT) AS rank FROM t
