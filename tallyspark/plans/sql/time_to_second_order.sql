-- Share of a region's new customers who have ordered again within n days; those with one order day still wait.
WITH days AS (SELECT DISTINCT customer_id, order_date FROM order_detail),
numbered AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date) AS k FROM days),
waits AS (
  SELECT r.region, coalesce(max(order_date) FILTER (k = 2), (SELECT max(order_date) FROM order_detail))
                   - min(order_date) FILTER (k = 1) AS days, count(*) FILTER (k = 2) AS back
  FROM numbered JOIN customer_dim USING (customer_id) JOIN country_dim USING (country_id) JOIN region_dim r USING (region_id)
  GROUP BY customer_id, r.region),
lengths AS (SELECT region, days, sum(back) AS returned FROM waits GROUP BY ALL HAVING sum(back) > 0),
rows AS (
  SELECT region, days, (SELECT count(*) FROM waits w WHERE w.region = l.region AND w.days >= l.days) AS waiting, returned FROM lengths l)
SELECT region, CAST(days AS BIGINT) AS days, waiting, CAST(returned AS BIGINT) AS returned,
       1 - product(1 - returned / waiting) OVER (PARTITION BY region ORDER BY days) AS share_back
FROM rows
