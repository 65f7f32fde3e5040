-- Gaps between distinct order days per customer, counted per bucket.
WITH d AS (SELECT DISTINCT customer_id, order_date FROM order_detail),
g AS (
  SELECT customer_id, date_diff('day', lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date), order_date) AS gap FROM d
)
SELECT CASE WHEN gap <= 7 THEN '1-7' WHEN gap <= 30 THEN '8-30' WHEN gap <= 90 THEN '31-90'
            WHEN gap <= 365 THEN '91-365' ELSE '366+' END AS bucket,
       count(*) AS gaps, count(DISTINCT customer_id) AS customers
FROM g WHERE gap IS NOT NULL GROUP BY 1
