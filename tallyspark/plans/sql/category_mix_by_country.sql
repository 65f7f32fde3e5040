-- Each country's revenue by category, as shares of the country's total.
WITH t AS (
  SELECT co.country, cat.category, sum(CAST(p.unit_price AS DECIMAL(18,6)) * CAST(od.quantity AS DECIMAL(20,0))) AS amount
  FROM order_detail od JOIN product_dim p ON od.product_id = p.product_id
  JOIN customer_dim c ON od.customer_id = c.customer_id
  JOIN country_dim co ON c.country_id = co.country_id
  JOIN category_dim cat ON p.category_id = cat.category_id
  GROUP BY 1, 2
)
SELECT country, category, CAST(round(amount, 2) AS DOUBLE) AS revenue,
       CAST(amount AS DOUBLE) / CAST(sum(amount) OVER (PARTITION BY country) AS DOUBLE) AS share
FROM t
