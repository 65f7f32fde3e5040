-- Revenue, lines and units per order day over lines whose product exists.
SELECT od.order_date, count(*) AS lines, CAST(sum(od.quantity) AS BIGINT) AS units,
       CAST(round(sum(CAST(p.unit_price AS DECIMAL(18,6)) * CAST(od.quantity AS DECIMAL(20,0))), 2) AS DOUBLE) AS revenue
FROM order_detail od JOIN product_dim p ON od.product_id = p.product_id
GROUP BY od.order_date
