-- Customers by place and spend level, with each segment's favourite category.
WITH bought AS (
  SELECT od.customer_id, p.category_id, CAST(p.unit_price AS DECIMAL(18,6)) * CAST(od.quantity AS DECIMAL(20,0)) AS amount
  FROM order_detail od JOIN product_dim p ON od.product_id = p.product_id
  WHERE od.customer_id IN (SELECT customer_id FROM customer_dim)
), spend AS (
  SELECT customer_id, sum(amount) AS spend FROM bought GROUP BY customer_id
), placed AS (
  SELECT s.customer_id, s.spend, r.region, co.country, c.city,
         1 + (3 * (rank() OVER (ORDER BY s.spend) - 1)) // count(*) OVER () AS spend_level
  FROM spend s JOIN customer_dim c USING (customer_id)
  LEFT JOIN country_dim co USING (country_id) LEFT JOIN region_dim r USING (region_id)
), best AS (
  SELECT country, city, spend_level, category
  FROM placed JOIN bought USING (customer_id) JOIN category_dim USING (category_id)
  GROUP BY country, city, spend_level, category
  QUALIFY row_number() OVER (PARTITION BY country, city, spend_level ORDER BY sum(amount) DESC, category) = 1
)
SELECT p.region, p.country, p.city, p.spend_level, count(*) AS customers,
       CAST(round(sum(p.spend), 2) AS DOUBLE) AS revenue, any_value(b.category) AS top_category
FROM placed p JOIN best b USING (country, city, spend_level)
GROUP BY ALL
