-- Unordered pairs of distinct items sharing at least 5 baskets, with support over all orders that have lines.
WITH baskets AS (SELECT DISTINCT order_id, item_id FROM order_lines WHERE item_id IS NOT NULL)
SELECT a.item_id AS item_a,
       b.item_id AS item_b,
       COUNT(*) AS orders,
       COUNT(*) / (SELECT CAST(COUNT(DISTINCT order_id) AS DOUBLE) FROM order_lines) AS support
FROM baskets a
JOIN baskets b ON a.order_id = b.order_id AND a.item_id < b.item_id
GROUP BY 1, 2
HAVING COUNT(*) >= 5
