-- Daily orders-mart revenue per store (the view orders_mart) with a total that restarts each calendar month.
SELECT store_id, order_date, revenue,
       CAST(SUM(revenue) OVER (PARTITION BY store_id, date_trunc('month', order_date) ORDER BY order_date
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18, 2)) AS month_to_date
FROM (SELECT store_id, order_date, CAST(SUM(revenue) AS DECIMAL(18, 2)) AS revenue FROM orders_mart GROUP BY 1, 2)
