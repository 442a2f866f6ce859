-- Per order header: whether any of its lines names a replacement item, and how many do.
SELECT h.order_id,
       CASE WHEN COALESCE(r.replaced, 0) > 0 THEN 1 ELSE 0 END AS has_replacements,
       COALESCE(r.replaced, 0) AS replaced_lines
FROM order_headers h
LEFT JOIN (SELECT order_id, COUNT(item_replaced_id) AS replaced FROM order_lines GROUP BY order_id) r
       ON r.order_id = h.order_id
