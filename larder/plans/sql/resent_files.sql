-- Pairs of export files whose rows, in src_row order, are equal in all 25 data columns.
WITH contents AS (
    SELECT src_file, COUNT(*) AS n,
           list(row(user_id, user_phone, driver_id, driver_phone, item_id, item_title, item_category, item_price,
             store_id, store_address, order_id, created_at, paid_at, delivery_started_at, canceled_at, payment_type,
             order_cancellation_reason, order_discount, address_text, delivered_at, delivery_cost, item_quantity,
             item_canceled_quantity, item_discount, item_replaced_id) ORDER BY src_row) AS content
    FROM feed_rows
    GROUP BY src_file
), twins AS (
    SELECT list(src_file) AS fs, ANY_VALUE(n) AS n FROM contents GROUP BY content HAVING COUNT(*) > 1
), firsts AS (
    SELECT unnest(fs) AS file_a, fs, n FROM twins
), pairs AS (
    SELECT file_a, unnest(fs) AS file_b, n FROM firsts
)
SELECT file_a, file_b, n AS rows FROM pairs WHERE file_a < file_b
