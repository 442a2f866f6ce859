-- Feed values per checked column that do not fit a 32-bit integer once cut toward zero; NULL and NaN never violate.
SELECT 'user_id' AS column_name, COUNT(*) FILTER (WHERE user_id < -2147483648 OR user_id > 2147483647) AS violations FROM feed_rows
UNION ALL
SELECT 'driver_id' AS column_name, COUNT(*) FILTER (WHERE driver_id < -2147483648 OR driver_id > 2147483647) AS violations FROM feed_rows
UNION ALL
SELECT 'item_id' AS column_name, COUNT(*) FILTER (WHERE item_id < -2147483648 OR item_id > 2147483647) AS violations FROM feed_rows
UNION ALL
SELECT 'store_id' AS column_name, COUNT(*) FILTER (WHERE store_id < -2147483648 OR store_id > 2147483647) AS violations FROM feed_rows
UNION ALL
SELECT 'order_id' AS column_name, COUNT(*) FILTER (WHERE order_id < -2147483648 OR order_id > 2147483647) AS violations FROM feed_rows
UNION ALL
SELECT 'order_discount' AS column_name, COUNT(*) FILTER (WHERE order_discount < -2147483648 OR order_discount > 2147483647) AS violations FROM feed_rows
UNION ALL
SELECT 'item_quantity' AS column_name, COUNT(*) FILTER (WHERE item_quantity < -2147483648 OR item_quantity > 2147483647) AS violations FROM feed_rows
UNION ALL
SELECT 'item_canceled_quantity' AS column_name, COUNT(*) FILTER (WHERE item_canceled_quantity < -2147483648 OR item_canceled_quantity > 2147483647) AS violations FROM feed_rows
UNION ALL
SELECT 'item_discount' AS column_name, COUNT(*) FILTER (WHERE item_discount < -2147483648 OR item_discount > 2147483647) AS violations FROM feed_rows
UNION ALL
SELECT 'item_replaced_id' AS column_name, COUNT(*) FILTER (WHERE item_replaced_id < -2147483648 OR item_replaced_id > 2147483647) AS violations FROM feed_rows
UNION ALL
SELECT 'item_price', COUNT(*) FILTER (WHERE NOT isnan(item_price) AND (isinf(item_price) OR trunc(item_price) < -2147483648 OR trunc(item_price) > 2147483647)) FROM feed_rows
UNION ALL
SELECT 'delivery_cost', COUNT(*) FILTER (WHERE NOT isnan(delivery_cost) AND (isinf(delivery_cost) OR trunc(delivery_cost) < -2147483648 OR trunc(delivery_cost) > 2147483647)) FROM feed_rows
