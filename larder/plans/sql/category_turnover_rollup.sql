-- Items-mart turnover and quantity (the view items_mart) by city and category, with city subtotals and a grand total.
SELECT 'city_category' AS level, city, category,
       CAST(SUM(turnover) AS DECIMAL(18, 2)) AS turnover, SUM(ordered_quantity) AS ordered_quantity
FROM items_mart GROUP BY city, category
UNION ALL
SELECT 'city', city, NULL,
       CAST(SUM(turnover) AS DECIMAL(18, 2)), SUM(ordered_quantity)
FROM items_mart GROUP BY city
UNION ALL
SELECT 'total', NULL, NULL,
       CAST(SUM(turnover) AS DECIMAL(18, 2)), SUM(ordered_quantity)
FROM items_mart
