-- Revenue by region, country and year with subtotals and a grand total.
WITH l AS (
  SELECT r.region, co.country, CAST(year(od.order_date) AS BIGINT) AS year, CAST(p.unit_price AS DECIMAL(18,6)) * CAST(od.quantity AS DECIMAL(20,0)) AS amount
  FROM order_detail od JOIN product_dim p ON od.product_id = p.product_id
  JOIN customer_dim c ON od.customer_id = c.customer_id
  JOIN country_dim co ON c.country_id = co.country_id
  JOIN region_dim r ON co.region_id = r.region_id
)
SELECT CASE grouping(year, region, country) WHEN 0 THEN 'country' WHEN 1 THEN 'region' WHEN 3 THEN 'year' ELSE 'all' END AS level,
       region, country, year, CAST(round(sum(amount), 2) AS DOUBLE) AS revenue, count(*) AS lines
FROM l GROUP BY ROLLUP (year, region, country)
