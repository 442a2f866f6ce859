-- The items mart over the core tables, for DuckDB: one row per day, store, item and delivery city.
WITH sales AS (
    SELECT CAST(o.created_at AS DATE) AS report_date, o.store_id, l.item_id, o.delivery_city AS city,
           l.order_id, l.item_quantity, l.item_canceled_quantity,
           CAST(c.item_price AS HUGEINT) * (100 - COALESCE(l.item_discount, 0)) * l.item_quantity AS turnover_h,
           s.store_name, c.item_category, c.item_title
    FROM order_lines l
    JOIN order_headers o ON o.order_id = l.order_id
    JOIN catalog c ON c.item_id = l.item_id
    JOIN shops s ON s.store_id = o.store_id
)
SELECT report_date, store_id, item_id,
       CAST(year(report_date) AS INTEGER) AS report_year,
       CAST(month(report_date) AS INTEGER) AS report_month,
       CAST(day(report_date) AS INTEGER) AS report_day,
       city,
       any_value(store_name) AS store_name,
       any_value(item_category) AS category,
       any_value(item_title) AS item,
       TRY_CAST(CAST(SUM(turnover_h) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(12, 2)) AS turnover,
       TRY_CAST(SUM(item_quantity) AS INTEGER) AS ordered_quantity,
       TRY_CAST(SUM(item_canceled_quantity) AS INTEGER) AS canceled_quantity,
       TRY_CAST(COUNT(DISTINCT order_id) AS INTEGER) AS orders_with_item_count,
       TRY_CAST(COUNT(DISTINCT CASE WHEN item_canceled_quantity > 0 THEN order_id END) AS INTEGER) AS canceled_orders_with_item_count
FROM sales
GROUP BY report_date, store_id, item_id, city
