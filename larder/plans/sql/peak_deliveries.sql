-- The most deliveries under way at any start moment, per store and day.
WITH deliveries AS (
  SELECT DISTINCT h.order_id, h.store_id, h.delivery_started_at AS started,
         (SELECT MIN(c.delivered_at) FROM courier_assignments c WHERE c.order_id = h.order_id) AS ended
  FROM order_headers h
), counted AS (
  SELECT * FROM deliveries WHERE ended > started
), at_starts AS (
  SELECT s.store_id, s.started, COUNT(DISTINCT d.order_id) AS under_way
  FROM counted s JOIN counted d
    ON d.store_id IS NOT DISTINCT FROM s.store_id AND d.started <= s.started AND d.ended > s.started
  GROUP BY s.store_id, s.started
)
SELECT store_id, CAST(started AS DATE) AS day, MAX(under_way) AS peak,
       ARG_MIN(started, (-under_way, started)) AS peak_at
FROM at_starts GROUP BY store_id, CAST(started AS DATE)
