-- Groups of feed rows equal in all 25 data columns, with the first copy in feed order (binary file name, then row).
SELECT g.first.f AS first_file, g.first.r AS first_row, g.copies, g.files
FROM (
    SELECT MIN({'f': src_file, 'r': src_row}) AS first, COUNT(*) AS copies, COUNT(DISTINCT src_file) AS files
    FROM feed_rows
    GROUP BY user_id, user_phone, driver_id, driver_phone, item_id, item_title, item_category, item_price,
             store_id, store_address, order_id, created_at, paid_at, delivery_started_at, canceled_at, payment_type,
             order_cancellation_reason, order_discount, address_text, delivered_at, delivery_cost, item_quantity,
             item_canceled_quantity, item_discount, item_replaced_id
    HAVING COUNT(*) > 1
) g
