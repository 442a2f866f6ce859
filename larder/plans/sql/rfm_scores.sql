-- Recency, frequency and monetary quintile scores per ordering user from the orders mart (the view orders_mart), as of 2026-03-16.
SELECT user_id, recency_days, frequency, monetary,
       CAST(NTILE(5) OVER (ORDER BY recency_days DESC, user_id) AS INTEGER) AS r_score,
       CAST(NTILE(5) OVER (ORDER BY frequency, user_id) AS INTEGER) AS f_score,
       CAST(NTILE(5) OVER (ORDER BY monetary NULLS FIRST, user_id) AS INTEGER) AS m_score
FROM (
    SELECT user_id,
           CAST(date_diff('day', MAX(order_date), DATE '2026-03-16') AS INTEGER) AS recency_days,
           COUNT(*) AS frequency,
           CAST(SUM(revenue) AS DECIMAL(18, 2)) AS monetary
    FROM orders_mart
    GROUP BY user_id
)
