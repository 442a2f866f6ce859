-- Order headers breaking at least one plausibility rule, one flag per rule; a comparison with NULL is false.
WITH f AS (
    SELECT h.order_id,
           COALESCE(h.paid_at < h.created_at, FALSE) AS paid_before_created,
           COALESCE(d.done < h.delivery_started_at, FALSE) AS delivered_before_start,
           d.done IS NOT NULL AND h.delivery_started_at IS NULL AS delivered_without_start,
           COALESCE(h.canceled_at < h.created_at, FALSE) AS canceled_before_created,
           COALESCE(h.order_discount < 0 OR h.order_discount > 100, FALSE) AS discount_out_of_range,
           COALESCE(x.bad, FALSE) AS cancel_exceeds_quantity,
           h.order_cancellation_reason IS NOT NULL AND h.canceled_at IS NULL AS reason_without_cancel
    FROM order_headers h
    LEFT JOIN (SELECT order_id, MIN(delivered_at) AS done FROM courier_assignments GROUP BY order_id) d ON d.order_id = h.order_id
    LEFT JOIN (SELECT order_id, bool_or(COALESCE(item_canceled_quantity > item_quantity, FALSE)) AS bad
               FROM order_lines GROUP BY order_id) x ON x.order_id = h.order_id
)
SELECT * FROM f
WHERE paid_before_created OR delivered_before_start OR delivered_without_start OR canceled_before_created
   OR discount_out_of_range OR cancel_exceeds_quantity OR reason_without_cancel
