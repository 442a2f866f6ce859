-- Daily items-mart turnover (the view items_mart) per store and item over every day of its sale span, with a 7-day sum.
WITH daily AS (
    SELECT store_id, item_id, report_date AS day, SUM(turnover) AS t FROM items_mart GROUP BY 1, 2, 3
), span AS (
    SELECT store_id, item_id, MIN(day) AS lo, MAX(day) AS hi FROM daily GROUP BY 1, 2
), grid AS (
    SELECT store_id, item_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span
)
SELECT g.store_id, g.item_id, g.day,
       CAST(COALESCE(d.t, 0) AS DECIMAL(18, 2)) AS day_turnover,
       CAST(SUM(COALESCE(d.t, 0)) OVER (PARTITION BY g.store_id, g.item_id ORDER BY g.day
                                        ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DECIMAL(18, 2)) AS rolling_7d
FROM grid g
LEFT JOIN daily d ON d.store_id = g.store_id AND d.item_id = g.item_id AND d.day = g.day
