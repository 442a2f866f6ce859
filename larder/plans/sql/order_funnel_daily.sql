-- Daily funnel per delivery city; each stage is counted on its own.
SELECT CAST(h.created_at AS DATE) AS order_date,
       h.delivery_city AS city,
       COUNT(*) AS created,
       COUNT(h.paid_at) AS paid,
       COUNT(h.delivery_started_at) AS started,
       COUNT(d.order_id) AS delivered,
       COUNT(h.canceled_at) AS canceled
FROM order_headers h
LEFT JOIN (SELECT DISTINCT order_id FROM courier_assignments WHERE delivered_at IS NOT NULL) d ON d.order_id = h.order_id
GROUP BY 1, 2
