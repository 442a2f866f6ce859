-- Monthly profit and loss per store over the orders mart (the view orders_mart).
SELECT store_id,
       order_year,
       order_month,
       store_name,
       COUNT(*) AS orders,
       CAST(SUM(turnover) AS DECIMAL(18, 2)) AS turnover,
       CAST(SUM(revenue) AS DECIMAL(18, 2)) AS revenue,
       CAST(SUM(expenses) AS DECIMAL(18, 2)) AS expenses,
       CAST(SUM(profit) AS DECIMAL(18, 2)) AS profit,
       CASE WHEN SUM(revenue) = 0 THEN NULL ELSE CAST(SUM(profit) AS DOUBLE) / CAST(SUM(revenue) AS DOUBLE) END AS margin
FROM orders_mart
GROUP BY store_id, order_year, order_month, store_name
