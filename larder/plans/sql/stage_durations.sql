-- Minutes between the life-cycle stages of every order header; the hand-over is the earliest courier delivered_at.
SELECT h.order_id,
       date_diff('microsecond', h.created_at, h.paid_at) / 60000000.0 AS to_paid,
       date_diff('microsecond', h.created_at, h.delivery_started_at) / 60000000.0 AS to_start,
       date_diff('microsecond', h.delivery_started_at, f.done) / 60000000.0 AS in_delivery,
       date_diff('microsecond', h.created_at, h.canceled_at) / 60000000.0 AS to_cancel,
       date_diff('microsecond', h.created_at, f.done) / 60000000.0 AS total
FROM order_headers h
LEFT JOIN (SELECT order_id, MIN(delivered_at) AS done FROM courier_assignments GROUP BY order_id) f ON f.order_id = h.order_id
