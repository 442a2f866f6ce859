-- Daily figures per delivery city over the orders mart (the view orders_mart).
SELECT order_date,
       city,
       COUNT(*) AS orders,
       SUM(orders_delivered) AS delivered,
       SUM(orders_canceled) AS canceled,
       SUM(orders_canceled_after_delivery) AS canceled_after_delivery,
       SUM(orders_canceled_service_error) AS service_errors,
       SUM(courier_changed) AS courier_changed,
       CAST(SUM(turnover) AS DECIMAL(18, 2)) AS turnover,
       CAST(SUM(revenue) AS DECIMAL(18, 2)) AS revenue,
       CAST(SUM(expenses) AS DECIMAL(18, 2)) AS expenses,
       CAST(SUM(profit) AS DECIMAL(18, 2)) AS profit
FROM orders_mart
GROUP BY order_date, city
