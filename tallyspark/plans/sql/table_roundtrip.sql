-- The order lines, unchanged.
SELECT order_id, customer_id, product_id, order_date, quantity FROM order_detail
