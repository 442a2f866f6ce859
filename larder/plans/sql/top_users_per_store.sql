-- The five users with the highest orders-mart revenue (the view orders_mart) at each store; ties by user_id.
SELECT store_id, position, user_id, revenue, orders
FROM (
    SELECT store_id, user_id, revenue, orders,
           CAST(ROW_NUMBER() OVER (PARTITION BY store_id ORDER BY revenue DESC NULLS LAST, user_id) AS INTEGER) AS position
    FROM (SELECT store_id, user_id, CAST(SUM(revenue) AS DECIMAL(18, 2)) AS revenue, COUNT(*) AS orders
          FROM orders_mart GROUP BY 1, 2)
)
WHERE position <= 5
