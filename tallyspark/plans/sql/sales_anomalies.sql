-- Days departing more than three deviations from the previous 28 days.
WITH d AS (
  SELECT od.order_date AS day, sum(CAST(p.unit_price AS DECIMAL(18,6)) * CAST(od.quantity AS DECIMAL(20,0))) AS amount
  FROM order_detail od JOIN product_dim p ON od.product_id = p.product_id GROUP BY 1
), cal AS (
  SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM d
), f AS (
  SELECT cal.day, CAST(coalesce(d.amount, 0) AS DOUBLE) AS amount FROM cal LEFT JOIN d ON cal.day = d.day
), w AS (
  SELECT day, amount,
         count(*) OVER (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS k,
         avg(amount) OVER (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS trailing_mean,
         stddev_pop(amount) OVER (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS trailing_std
  FROM f
)
SELECT day, round(amount, 2) AS revenue, trailing_mean, trailing_std, (amount - trailing_mean) / trailing_std AS z
FROM w WHERE k = 28 AND trailing_std > 0 AND abs((amount - trailing_mean) / trailing_std) > 3
