-- Ordered and fulfilled units per item; a line's canceled units above its ordered units count as 0 fulfilled.
SELECT l.item_id,
       c.item_category,
       COUNT(*) AS lines,
       SUM(l.item_quantity) AS ordered,
       SUM(GREATEST(l.item_quantity - l.item_canceled_quantity, 0)) AS fulfilled,
       CASE WHEN SUM(l.item_quantity) = 0 THEN NULL
            ELSE CAST(SUM(GREATEST(l.item_quantity - l.item_canceled_quantity, 0)) AS DOUBLE) / SUM(l.item_quantity) END AS fill_rate
FROM order_lines l
LEFT JOIN (SELECT DISTINCT item_id, item_category FROM catalog) c ON c.item_id = l.item_id
GROUP BY l.item_id, c.item_category
