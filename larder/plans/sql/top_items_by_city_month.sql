-- The ten items with the highest items-mart turnover per delivery city and month (the view items_mart); ties by item_id.
SELECT city, report_year, report_month, rank, item_id, item, turnover
FROM (
    SELECT t.city, t.report_year, t.report_month, t.item_id, c.item_title AS item, t.turnover,
           CAST(ROW_NUMBER() OVER (PARTITION BY t.city, t.report_year, t.report_month
                                   ORDER BY t.turnover DESC NULLS LAST, t.item_id) AS INTEGER) AS rank
    FROM (SELECT city, report_year, report_month, item_id, CAST(SUM(turnover) AS DECIMAL(18, 2)) AS turnover
          FROM items_mart GROUP BY 1, 2, 3, 4) t
    LEFT JOIN (SELECT item_id, any_value(item_title) AS item_title FROM catalog GROUP BY item_id) c ON c.item_id = t.item_id
)
WHERE rank <= 10
