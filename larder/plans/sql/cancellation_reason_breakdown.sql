-- Canceled orders per store and stored reason (NULL is its own reason), with the reason's share of the store's cancellations.
SELECT store_id,
       order_cancellation_reason AS reason,
       COUNT(*) AS canceled_orders,
       COUNT(*) / CAST(SUM(COUNT(*)) OVER (PARTITION BY store_id) AS DOUBLE) AS share,
       COALESCE(order_cancellation_reason IN ('Ошибка приложения', 'Проблемы с оплатой'), FALSE) AS service_error
FROM order_headers
WHERE canceled_at IS NOT NULL
GROUP BY store_id, order_cancellation_reason
