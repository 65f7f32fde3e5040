-- Recency, frequency and spend scores from 1 to 5.
WITH v AS (
  SELECT od.customer_id, max(od.order_date) AS last_order, count(DISTINCT od.order_date) AS frequency,
         sum(CAST(p.unit_price AS DECIMAL(18,6)) * CAST(od.quantity AS DECIMAL(20,0))) AS monetary
  FROM order_detail od JOIN product_dim p ON od.product_id = p.product_id GROUP BY od.customer_id
), r AS (
  SELECT *, CAST(date_diff('day', last_order, max(last_order) OVER ()) AS BIGINT) AS recency, count(*) OVER () AS n FROM v
)
SELECT customer_id, recency, frequency, CAST(round(monetary, 2) AS DOUBLE) AS monetary,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY recency DESC) - 1) / n) AS BIGINT) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / n) AS BIGINT) AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / n) AS BIGINT) AS m_score
FROM r
