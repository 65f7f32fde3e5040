-- Summary per customer id of the order lines.
SELECT od.customer_id, min(od.order_date) AS first_order, max(od.order_date) AS last_order, count(*) AS lines,
       count(DISTINCT od.product_id) AS distinct_products, CAST(sum(od.quantity) AS BIGINT) AS units,
       CAST(round(coalesce(sum(CAST(p.unit_price AS DECIMAL(18,6)) * CAST(od.quantity AS DECIMAL(20,0))), 0), 2) AS DOUBLE) AS revenue
FROM order_detail od LEFT JOIN product_dim p ON od.product_id = p.product_id
GROUP BY od.customer_id
