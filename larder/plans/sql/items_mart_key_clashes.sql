-- Items-mart rows (the view items_mart) sharing date, store and item across several delivery cities.
SELECT report_date, store_id, item_id,
       CAST(COUNT(*) AS INTEGER) AS city_count,
       list_sort(list(DISTINCT city)) AS cities
FROM items_mart
GROUP BY 1, 2, 3
HAVING COUNT(*) > 1
