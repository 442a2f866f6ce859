-- The orders mart over the core tables, for DuckDB, with exact integer money.
-- Amounts are counted in 1/10000 rouble and rounded to cents half away from zero.
WITH line_totals AS (
    SELECT l.order_id,
           SUM(CAST(c.item_price AS HUGEINT) * (100 - COALESCE(l.item_discount, 0)) * l.item_quantity) AS gross,
           SUM(CAST(c.item_price AS HUGEINT) * (100 - COALESCE(l.item_discount, 0))
               * GREATEST(l.item_quantity - l.item_canceled_quantity, 0)) AS net
    FROM order_lines l JOIN catalog c ON c.item_id = l.item_id
    GROUP BY l.order_id
), couriers_per_order AS (
    SELECT order_id,
           SUM(delivery_cost) AS expenses,
           list_sort(list_distinct(list(driver_id))) AS ids,
           MAX(CASE WHEN delivered_at IS NOT NULL THEN 1 ELSE 0 END) AS delivered
    FROM courier_assignments GROUP BY order_id
), amounts AS (
    SELECT o.*, s.store_name,
           COALESCE(t.gross, 0) * (100 - o.order_discount) AS turnover_x,
           COALESCE(t.net, 0) * (100 - o.order_discount) AS revenue_x,
           CAST(COALESCE(k.expenses, 0) AS HUGEINT) AS expenses_r,
           COALESCE(t.net, 0) * (100 - o.order_discount) - CAST(COALESCE(k.expenses, 0) AS HUGEINT) * 10000 AS profit_x,
           COALESCE(k.delivered, 0) AS delivered,
           COALESCE(k.ids, []) AS ids
    FROM order_headers o
    JOIN shops s ON s.store_id = o.store_id
    LEFT JOIN line_totals t ON t.order_id = o.order_id
    LEFT JOIN couriers_per_order k ON k.order_id = o.order_id
)
SELECT order_id,
       CAST(year(created_at) AS INTEGER) AS order_year,
       CAST(month(created_at) AS INTEGER) AS order_month,
       CAST(day(created_at) AS INTEGER) AS order_day,
       CAST(created_at AS DATE) AS order_date,
       delivery_city AS city,
       store_name,
       store_id,
       user_id,
       TRY_CAST(CAST(CASE WHEN turnover_x >= 0 THEN (turnover_x + 50) // 100 ELSE -((-turnover_x + 50) // 100) END AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(12, 2)) AS turnover,
       TRY_CAST(CAST(CASE WHEN revenue_x >= 0 THEN (revenue_x + 50) // 100 ELSE -((-revenue_x + 50) // 100) END AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(12, 2)) AS revenue,
       TRY_CAST(expenses_r AS DECIMAL(12, 2)) AS expenses,
       TRY_CAST(CAST(CASE WHEN profit_x >= 0 THEN (profit_x + 50) // 100 ELSE -((-profit_x + 50) // 100) END AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(12, 2)) AS profit,
       1 AS orders_created,
       CAST(delivered AS INTEGER) AS orders_delivered,
       CASE WHEN canceled_at IS NOT NULL THEN 1 ELSE 0 END AS orders_canceled,
       CASE WHEN canceled_at IS NOT NULL AND delivered = 1 THEN 1 ELSE 0 END AS orders_canceled_after_delivery,
       CASE WHEN canceled_at IS NOT NULL AND order_cancellation_reason IN ('Ошибка приложения', 'Проблемы с оплатой') THEN 1 ELSE 0 END AS orders_canceled_service_error,
       CASE WHEN len(ids) > 1 THEN 1 ELSE 0 END AS courier_changed,
       ids AS driver_ids
FROM amounts
