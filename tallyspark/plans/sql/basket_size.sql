-- Baskets per month with average lines and revenue.
WITH b AS (
  SELECT od.customer_id, od.order_date, count(*) AS lines, sum(CAST(p.unit_price AS DECIMAL(18,6)) * CAST(od.quantity AS DECIMAL(20,0))) AS amount
  FROM order_detail od JOIN product_dim p ON od.product_id = p.product_id GROUP BY 1, 2
)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS baskets,
       CAST(sum(lines) AS DOUBLE) / count(*) AS avg_lines, CAST(sum(amount) AS DOUBLE) / count(*) AS avg_revenue,
       max(lines) AS max_lines
FROM b GROUP BY 1
