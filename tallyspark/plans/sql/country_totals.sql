-- Revenue per country in whole units.
SELECT co.country AS Country,
       CAST(round(sum(CAST(p.unit_price AS DECIMAL(18,6)) * CAST(od.quantity AS DECIMAL(20,0))), 0) AS DOUBLE) AS CountryTotal
FROM order_detail od JOIN customer_dim c ON od.customer_id = c.customer_id
JOIN product_dim p ON od.product_id = p.product_id
JOIN country_dim co ON c.country_id = co.country_id
GROUP BY co.country
