-- Monthly revenue per region against the same month a year before.
WITH m AS (
  SELECT r.region, CAST(year(od.order_date) AS BIGINT) AS year, CAST(month(od.order_date) AS BIGINT) AS month,
         CAST(round(sum(CAST(p.unit_price AS DECIMAL(18,6)) * CAST(od.quantity AS DECIMAL(20,0))), 2) AS DOUBLE) AS revenue
  FROM order_detail od JOIN product_dim p ON od.product_id = p.product_id
  JOIN customer_dim c ON od.customer_id = c.customer_id
  JOIN country_dim co ON c.country_id = co.country_id
  JOIN region_dim r ON co.region_id = r.region_id
  GROUP BY 1, 2, 3
)
SELECT a.region, a.year, a.month, a.revenue, b.revenue AS prior_revenue,
       CASE WHEN b.revenue IS NULL OR b.revenue = 0 THEN NULL ELSE (a.revenue - b.revenue) / b.revenue END AS growth
FROM m a LEFT JOIN m b ON a.region = b.region AND a.year = b.year + 1 AND a.month = b.month
