-- Users by the ISO week (Monday) of their first order, and how many of them order in each later week.
WITH weeks AS (
    SELECT DISTINCT user_id, CAST(date_trunc('week', created_at) AS DATE) AS week FROM order_headers
), cohorts AS (
    SELECT user_id, MIN(week) AS cohort_week FROM weeks GROUP BY user_id
), sizes AS (
    SELECT cohort_week, COUNT(*) AS cohort_size FROM cohorts GROUP BY cohort_week
)
SELECT c.cohort_week,
       CAST(date_diff('day', c.cohort_week, w.week) / 7 AS INTEGER) AS week_offset,
       s.cohort_size,
       COUNT(*) AS active_users,
       COUNT(*) / CAST(s.cohort_size AS DOUBLE) AS retention
FROM weeks w
JOIN cohorts c ON c.user_id = w.user_id
JOIN sizes s ON s.cohort_week = c.cohort_week
GROUP BY 1, 2, 3
