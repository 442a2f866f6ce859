-- Orders-mart against items-mart turnover per day and store (the views orders_mart and items_mart); a missing side is 0.
SELECT COALESCE(o.d, i.d) AS report_date,
       COALESCE(o.store_id, i.store_id) AS store_id,
       CAST(COALESCE(o.t, 0) AS DECIMAL(18, 2)) AS orders_turnover,
       CAST(COALESCE(i.t, 0) AS DECIMAL(18, 2)) AS items_turnover,
       CAST(COALESCE(o.t, 0) - COALESCE(i.t, 0) AS DECIMAL(18, 2)) AS gap
FROM (SELECT order_date AS d, store_id, SUM(turnover) AS t FROM orders_mart GROUP BY 1, 2) o
FULL OUTER JOIN (SELECT report_date AS d, store_id, SUM(turnover) AS t FROM items_mart GROUP BY 1, 2) i
    ON o.d = i.d AND o.store_id = i.store_id
