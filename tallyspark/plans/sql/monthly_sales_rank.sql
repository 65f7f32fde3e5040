-- Months ranked by sales pooled over years, each line rounded first.
WITH m AS (
  SELECT strftime(od.order_date, '%B') AS Month,
         CAST(sum(round(CAST(p.unit_price AS DECIMAL(18,6)) * CAST(od.quantity AS DECIMAL(20,0)), 0)) AS DOUBLE) AS Total
  FROM order_detail od JOIN product_dim p ON od.product_id = p.product_id
  GROUP BY 1
)
SELECT Month, Total, CAST(rank() OVER (ORDER BY Total DESC) AS BIGINT) AS TotalRank FROM m
