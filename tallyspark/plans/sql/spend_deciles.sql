-- Customers in ten spend deciles.
WITH v AS (
  SELECT od.customer_id, max(od.order_date) AS last_order, count(DISTINCT od.order_date) AS frequency,
         sum(CAST(p.unit_price AS DECIMAL(18,6)) * CAST(od.quantity AS DECIMAL(20,0))) AS monetary
  FROM order_detail od JOIN product_dim p ON od.product_id = p.product_id GROUP BY od.customer_id
), d AS (
  SELECT *, CAST(1 + floor(10 * (rank() OVER (ORDER BY monetary) - 1) / count(*) OVER ()) AS BIGINT) AS decile FROM v
), g AS (
  SELECT decile, count(*) AS customers, sum(monetary) AS revenue, min(monetary) AS lo, max(monetary) AS hi FROM d GROUP BY decile
)
SELECT decile, customers, CAST(round(revenue, 2) AS DOUBLE) AS revenue, CAST(round(lo, 2) AS DOUBLE) AS min_spend,
       CAST(round(hi, 2) AS DOUBLE) AS max_spend, CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) AS share
FROM g
