-- Orders per delivery city and month, one column per known payment type; any other type, '' included, counts as other.
SELECT delivery_city AS city,
       CAST(year(created_at) AS INTEGER) AS order_year,
       CAST(month(created_at) AS INTEGER) AS order_month,
       COUNT(*) FILTER (WHERE payment_type = 'card') AS card,
       COUNT(*) FILTER (WHERE payment_type = 'cash') AS cash,
       COUNT(*) FILTER (WHERE payment_type = 'card_online') AS card_online,
       COUNT(*) FILTER (WHERE payment_type = 'sbp') AS sbp,
       COUNT(*) FILTER (WHERE payment_type IS NULL OR payment_type NOT IN ('card', 'cash', 'card_online', 'sbp')) AS other,
       COUNT(*) AS total
FROM order_headers
GROUP BY 1, 2, 3
