-- Deliveries under way while the same courier had others.
WITH deliveries AS (
  SELECT c.order_id, c.driver_id, h.store_id, h.delivery_started_at AS began, c.delivered_at AS ended
  FROM courier_assignments c JOIN order_headers h USING (order_id)
  WHERE c.delivered_at > h.delivery_started_at
)
SELECT a.order_id, a.driver_id, COUNT(*) AS overlapping,
       COUNT(*) FILTER (WHERE a.store_id IS DISTINCT FROM b.store_id) AS from_other_stores
FROM deliveries a JOIN deliveries b
  ON a.driver_id = b.driver_id AND a.order_id <> b.order_id AND a.began < b.ended AND b.began < a.ended
GROUP BY a.order_id, a.driver_id
