-- Sales against visitors per shop and month; ratios over days with a visitor count.
WITH sales AS (
  SELECT s.store_id, od.order_date AS day, count(*) AS n,
         sum(CAST(p.unit_price AS DECIMAL(18,6)) * CAST(od.quantity AS DECIMAL(20,0))) AS amount
  FROM order_detail od JOIN product_dim p USING (product_id) JOIN order_store s USING (order_id)
  GROUP BY 1, 2
), days AS (
  SELECT store_id, day, n, amount, visitors FROM sales FULL JOIN (SELECT DISTINCT * FROM store_footfall) USING (store_id, day)
)
SELECT store_id, CAST(date_trunc('month', day) AS DATE) AS month,
       CAST(round(coalesce(sum(amount), 0), 2) AS DOUBLE) AS revenue, CAST(coalesce(sum(n), 0) AS BIGINT) AS lines,
       CAST(sum(visitors) AS BIGINT) AS visitors, count(visitors) AS counted_days,
       CAST(coalesce(sum(amount) FILTER (visitors IS NOT NULL), 0) AS DOUBLE) / nullif(sum(visitors), 0) AS revenue_per_visitor,
       coalesce(sum(n) FILTER (visitors IS NOT NULL), 0) / nullif(sum(visitors), 0) AS lines_per_visitor
FROM days GROUP BY 1, 2
