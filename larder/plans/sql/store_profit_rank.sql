-- Monthly profit per store from the orders mart (the view orders_mart), ranked within the store's city and month.
SELECT p.store_id, p.order_year, p.order_month, s.store_city, p.profit,
       CAST(RANK() OVER (PARTITION BY s.store_city, p.order_year, p.order_month ORDER BY p.profit DESC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT store_id, order_year, order_month, CAST(SUM(profit) AS DECIMAL(18, 2)) AS profit
      FROM orders_mart GROUP BY 1, 2, 3) p
JOIN (SELECT store_id, any_value(store_city) AS store_city FROM shops GROUP BY store_id) s ON s.store_id = p.store_id
