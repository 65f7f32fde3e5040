-- Longest gap between consecutive order lines per customer, earliest on ties.
WITH l AS (
  SELECT customer_id, order_date,
         lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS prev
  FROM order_detail
), g AS (
  SELECT customer_id, order_date, prev, date_diff('day', prev, order_date) AS gap,
         row_number() OVER (PARTITION BY customer_id ORDER BY date_diff('day', prev, order_date) DESC NULLS LAST, order_date) AS k
  FROM l
)
SELECT c.customer_id AS CustomerID, c.first_name AS FirstName, c.last_name AS LastName, co.country AS Country,
       strftime(g.order_date, '%Y-%m-%d') AS OrderDate, strftime(g.prev, '%Y-%m-%d') AS PreviousOrderDate,
       CAST(g.gap AS DOUBLE) AS MaxDaysWithoutOrder
FROM g JOIN customer_dim c ON g.customer_id = c.customer_id
LEFT JOIN country_dim co ON c.country_id = co.country_id
WHERE g.k = 1
