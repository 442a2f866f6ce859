-- Orders, distinct users and distinct days per delivery city, ISO weekday (Monday = 1) and hour of created_at.
SELECT delivery_city AS city,
       CAST(isodow(created_at) AS INTEGER) AS weekday,
       CAST(hour(created_at) AS INTEGER) AS hour,
       COUNT(*) AS orders,
       COUNT(DISTINCT user_id) AS users,
       COUNT(DISTINCT CAST(created_at AS DATE)) AS days
FROM order_headers
GROUP BY 1, 2, 3
