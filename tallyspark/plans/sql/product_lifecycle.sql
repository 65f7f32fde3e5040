-- First and last sale, sale days, active months and lines per product.
SELECT p.product_id, p.product_name, min(od.order_date) AS first_sale, max(od.order_date) AS last_sale,
       count(DISTINCT od.order_date) AS sale_days, count(DISTINCT date_trunc('month', od.order_date)) AS active_months,
       CAST(date_diff('day', min(od.order_date), max(od.order_date)) + 1 AS BIGINT) AS days_on_sale, count(*) AS lines
FROM order_detail od JOIN product_dim p ON od.product_id = p.product_id
GROUP BY p.product_id, p.product_name
