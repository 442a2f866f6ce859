-- Per courier and order day: assignments, deliveries, pay and the median non-negative delivery minutes.
SELECT a.driver_id,
       CAST(h.created_at AS DATE) AS day,
       COUNT(*) AS assignments,
       COUNT(a.delivered_at) AS deliveries,
       SUM(a.delivery_cost) AS cost,
       MEDIAN(CASE WHEN a.delivered_at >= h.delivery_started_at
                   THEN date_diff('microsecond', h.delivery_started_at, a.delivered_at) / 60000000.0 END) AS median_minutes
FROM courier_assignments a
JOIN order_headers h ON h.order_id = a.order_id
GROUP BY 1, 2
