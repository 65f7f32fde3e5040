-- Spend per customer id, year and quarter, whole units.
SELECT 'Q' || CAST(quarter(od.order_date) AS VARCHAR) AS Quarter, CAST(year(od.order_date) AS BIGINT) AS Year,
       od.customer_id AS CustomerID,
       CAST(round(sum(CAST(p.unit_price AS DECIMAL(18,6)) * CAST(od.quantity AS DECIMAL(20,0))), 0) AS DOUBLE) AS Total
FROM order_detail od JOIN product_dim p ON od.product_id = p.product_id
GROUP BY 1, 2, 3
