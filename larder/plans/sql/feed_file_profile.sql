-- Per export file: rows, orders, header orders, rows without order, in-file content repeats and the created_at range.
WITH copies AS (
    SELECT src_file, COUNT(*) - 1 AS extra
    FROM feed_rows
    GROUP BY src_file, user_id, user_phone, driver_id, driver_phone, item_id, item_title, item_category, item_price,
             store_id, store_address, order_id, created_at, paid_at, delivery_started_at, canceled_at, payment_type,
             order_cancellation_reason, order_discount, address_text, delivered_at, delivery_cost, item_quantity,
             item_canceled_quantity, item_discount, item_replaced_id
)
SELECT f.src_file,
       COUNT(*) AS rows,
       COUNT(DISTINCT f.order_id) AS orders,
       COUNT(DISTINCT CASE WHEN f.user_id IS NOT NULL AND f.store_id IS NOT NULL THEN f.order_id END) AS header_orders,
       COUNT(*) FILTER (WHERE f.order_id IS NULL) AS rows_without_order,
       ANY_VALUE(c.repeated) AS repeated_rows,
       MIN(f.created_at) AS min_created_at,
       MAX(f.created_at) AS max_created_at
FROM feed_rows f
JOIN (SELECT src_file, SUM(extra) AS repeated FROM copies GROUP BY src_file) c ON c.src_file = f.src_file
GROUP BY f.src_file
