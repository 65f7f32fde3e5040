-- The hundred product pairs most often bought in one basket.
WITH i AS (
  SELECT DISTINCT od.customer_id, od.order_date, od.product_id
  FROM order_detail od JOIN product_dim p ON od.product_id = p.product_id
), s AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS support
  FROM i a JOIN i b ON a.customer_id = b.customer_id AND a.order_date = b.order_date AND a.product_id < b.product_id
  GROUP BY 1, 2
), k AS (SELECT *, CAST(rank() OVER (ORDER BY support DESC) AS BIGINT) AS rank FROM s),
h AS (SELECT product_id, count(*) AS baskets FROM i GROUP BY product_id),
n AS (SELECT count(*) AS b FROM (SELECT DISTINCT customer_id, order_date FROM i))
SELECT k.product_a, k.product_b, k.support, CAST(k.support AS DOUBLE) / ha.baskets AS confidence,
       CAST(k.support AS DOUBLE) * n.b / (CAST(ha.baskets AS DOUBLE) * hb.baskets) AS lift, k.rank
FROM k JOIN h ha ON k.product_a = ha.product_id JOIN h hb ON k.product_b = hb.product_id, n
WHERE k.rank <= 100
