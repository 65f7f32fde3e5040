-- Revenue per region through customer and country.
SELECT r.region AS Region,
       CAST(round(sum(CAST(p.unit_price AS DECIMAL(18,6)) * CAST(od.quantity AS DECIMAL(20,0))), 2) AS DOUBLE) AS Total
FROM order_detail od JOIN customer_dim c ON od.customer_id = c.customer_id
JOIN product_dim p ON od.product_id = p.product_id
JOIN country_dim co ON c.country_id = co.country_id
JOIN region_dim r ON co.region_id = r.region_id
GROUP BY r.region
