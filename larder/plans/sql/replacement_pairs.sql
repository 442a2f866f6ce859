-- Replaced lines of known orders per store and (item, replacement) as stored.
SELECT h.store_id, l.item_id, l.item_replaced_id,
       COUNT(*) AS lines,
       COUNT(DISTINCT l.order_id) AS orders,
       SUM(l.item_quantity) AS quantity
FROM order_lines l
JOIN (SELECT DISTINCT order_id, store_id FROM order_headers) h ON h.order_id = l.order_id
WHERE l.item_replaced_id IS NOT NULL
GROUP BY 1, 2, 3
