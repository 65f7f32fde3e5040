-- Seven-day trailing average of daily revenue per region, missing days as zero.
WITH d AS (
  SELECT r.region, od.order_date AS day, sum(CAST(p.unit_price AS DECIMAL(18,6)) * CAST(od.quantity AS DECIMAL(20,0))) AS amount
  FROM order_detail od JOIN product_dim p ON od.product_id = p.product_id
  JOIN customer_dim c ON od.customer_id = c.customer_id
  JOIN country_dim co ON c.country_id = co.country_id
  JOIN region_dim r ON co.region_id = r.region_id
  GROUP BY 1, 2
), cal AS (
  SELECT region, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM d GROUP BY region
), f AS (
  SELECT cal.region, cal.day, coalesce(d.amount, 0) AS amount
  FROM cal LEFT JOIN d ON cal.region = d.region AND cal.day = d.day
)
SELECT region, day, CAST(round(amount, 2) AS DOUBLE) AS revenue,
       CAST(sum(amount) OVER (PARTITION BY region ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DOUBLE) / 7 AS avg_7d
FROM f
