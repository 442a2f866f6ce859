-- Exact line turnover (whole-rouble price times the kept percentage, in cents) over the cube of city, category and payment type.
WITH lines AS (
    SELECT o.delivery_city AS city, c.item_category AS category, o.payment_type,
           CAST(c.item_price AS HUGEINT) * (100 - COALESCE(l.item_discount, 0)) * l.item_quantity AS cents
    FROM order_lines l
    JOIN order_headers o ON o.order_id = l.order_id
    JOIN catalog c ON c.item_id = l.item_id
    JOIN shops s ON s.store_id = o.store_id
)
SELECT city, category, payment_type,
       CAST(GROUPING(city, category, payment_type) AS INTEGER) AS rollup_mask,
       CAST(CAST(SUM(cents) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(18, 2)) AS turnover,
       COUNT(*) AS lines
FROM lines
GROUP BY CUBE (city, category, payment_type)
