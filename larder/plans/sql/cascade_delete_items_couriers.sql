-- Rows deleted and left once household items and departed couriers are gone.
WITH items AS (
  SELECT DISTINCT item_id FROM catalog WHERE item_category = 'Household' AND item_id IS NOT NULL
), gone AS (
  SELECT DISTINCT driver_id FROM couriers c
  WHERE driver_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM courier_assignments a
    WHERE a.driver_id = c.driver_id AND a.delivered_at >= TIMESTAMP '2026-03-15 21:00:00')
), marked AS (
  SELECT 'catalog' AS table_name, COALESCE(item_id IN (SELECT item_id FROM items), FALSE) AS hit FROM catalog
  UNION ALL
  SELECT 'order_lines', COALESCE(item_id IN (SELECT item_id FROM items), FALSE)
      OR COALESCE(item_replaced_id IN (SELECT item_id FROM items), FALSE) FROM order_lines
  UNION ALL
  SELECT 'couriers', COALESCE(driver_id IN (SELECT driver_id FROM gone), FALSE) FROM couriers
  UNION ALL
  SELECT 'courier_assignments', COALESCE(driver_id IN (SELECT driver_id FROM gone), FALSE) FROM courier_assignments
)
SELECT table_name, COUNT(*) FILTER (WHERE hit) AS deleted_rows, COUNT(*) FILTER (WHERE NOT hit) AS remaining_rows
FROM marked GROUP BY table_name
