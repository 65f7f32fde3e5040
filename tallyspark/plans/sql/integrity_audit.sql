-- Key and not-null violations per store table and rule.
SELECT 'region_dim' AS table_name, 'pk_unique' AS rule, CAST(coalesce(sum(n), 0) AS BIGINT) AS violations FROM (SELECT count(*) AS n FROM region_dim GROUP BY region_id HAVING count(*) > 1)
UNION ALL
SELECT 'region_dim', 'not_null', count(*) FILTER (WHERE region_id IS NULL OR region IS NULL) FROM region_dim
UNION ALL
SELECT 'country_dim' AS table_name, 'pk_unique' AS rule, CAST(coalesce(sum(n), 0) AS BIGINT) AS violations FROM (SELECT count(*) AS n FROM country_dim GROUP BY country_id HAVING count(*) > 1)
UNION ALL
SELECT 'country_dim', 'not_null', count(*) FILTER (WHERE country_id IS NULL OR country IS NULL OR region_id IS NULL) FROM country_dim
UNION ALL
SELECT 'customer_dim' AS table_name, 'pk_unique' AS rule, CAST(coalesce(sum(n), 0) AS BIGINT) AS violations FROM (SELECT count(*) AS n FROM customer_dim GROUP BY customer_id HAVING count(*) > 1)
UNION ALL
SELECT 'customer_dim', 'not_null', count(*) FILTER (WHERE customer_id IS NULL OR first_name IS NULL OR last_name IS NULL OR address IS NULL OR city IS NULL OR country_id IS NULL) FROM customer_dim
UNION ALL
SELECT 'category_dim' AS table_name, 'pk_unique' AS rule, CAST(coalesce(sum(n), 0) AS BIGINT) AS violations FROM (SELECT count(*) AS n FROM category_dim GROUP BY category_id HAVING count(*) > 1)
UNION ALL
SELECT 'category_dim', 'not_null', count(*) FILTER (WHERE category_id IS NULL OR category IS NULL OR category_description IS NULL) FROM category_dim
UNION ALL
SELECT 'product_dim' AS table_name, 'pk_unique' AS rule, CAST(coalesce(sum(n), 0) AS BIGINT) AS violations FROM (SELECT count(*) AS n FROM product_dim GROUP BY product_id HAVING count(*) > 1)
UNION ALL
SELECT 'product_dim', 'not_null', count(*) FILTER (WHERE product_id IS NULL OR product_name IS NULL OR unit_price IS NULL OR category_id IS NULL) FROM product_dim
UNION ALL
SELECT 'order_detail' AS table_name, 'pk_unique' AS rule, CAST(coalesce(sum(n), 0) AS BIGINT) AS violations FROM (SELECT count(*) AS n FROM order_detail GROUP BY order_id HAVING count(*) > 1)
UNION ALL
SELECT 'order_detail', 'not_null', count(*) FILTER (WHERE order_id IS NULL OR customer_id IS NULL OR product_id IS NULL OR order_date IS NULL OR quantity IS NULL) FROM order_detail
UNION ALL
SELECT 'country_dim', 'fk:region_id', count(*) FROM country_dim x WHERE x.region_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM region_dim y WHERE y.region_id = x.region_id)
UNION ALL
SELECT 'customer_dim', 'fk:country_id', count(*) FROM customer_dim x WHERE x.country_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM country_dim y WHERE y.country_id = x.country_id)
UNION ALL
SELECT 'product_dim', 'fk:category_id', count(*) FROM product_dim x WHERE x.category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM category_dim y WHERE y.category_id = x.category_id)
UNION ALL
SELECT 'order_detail', 'fk:customer_id', count(*) FROM order_detail x WHERE x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_dim y WHERE y.customer_id = x.customer_id)
UNION ALL
SELECT 'order_detail', 'fk:product_id', count(*) FROM order_detail x WHERE x.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_dim y WHERE y.product_id = x.product_id)
