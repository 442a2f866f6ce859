-- Position of each order line within its order by ascending line_id, from 1 without gaps.
SELECT line_id, order_id, CAST(ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY line_id) AS INTEGER) AS line_no
FROM order_lines
