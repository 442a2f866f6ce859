-- Rows left once orders canceled before 10 March 2026 are gone with their children.
WITH gone AS (
  SELECT order_id FROM order_headers WHERE canceled_at < TIMESTAMP '2026-03-10 00:00:00' AND order_id IS NOT NULL
)
SELECT 'order_headers' AS table_name, COUNT(*) AS remaining_rows FROM order_headers
WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM gone)
UNION ALL
SELECT 'courier_assignments', COUNT(*) FROM courier_assignments
WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM gone)
UNION ALL
SELECT 'order_lines', COUNT(*) FROM order_lines
WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM gone)
