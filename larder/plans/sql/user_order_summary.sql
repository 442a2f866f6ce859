-- Per app user: order counts and times from the headers, outcomes and revenue from the orders mart (the view orders_mart).
SELECT u.user_id,
       COALESCE(o.orders, 0) AS orders,
       COALESCE(m.delivered, 0) AS delivered_orders,
       COALESCE(m.canceled, 0) AS canceled_orders,
       CAST(COALESCE(m.revenue, 0) AS DECIMAL(18, 2)) AS revenue,
       o.first_order_at,
       o.last_order_at,
       COALESCE(o.stores, 0) AS stores
FROM (SELECT DISTINCT user_id FROM app_users) u
LEFT JOIN (SELECT user_id, COUNT(*) AS orders, MIN(created_at) AS first_order_at, MAX(created_at) AS last_order_at,
                  COUNT(DISTINCT store_id) AS stores
           FROM order_headers GROUP BY user_id) o ON o.user_id = u.user_id
LEFT JOIN (SELECT user_id, SUM(orders_delivered) AS delivered, SUM(orders_canceled) AS canceled, SUM(revenue) AS revenue
           FROM orders_mart GROUP BY user_id) m ON m.user_id = u.user_id
