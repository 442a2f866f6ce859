-- How long archived users wait before ordering again, by how their order went.
WITH waits AS (
  SELECT CASE WHEN canceled_at IS NOT NULL THEN 'canceled'
              WHEN delivered_at > delivery_started_at + INTERVAL 45 MINUTE THEN 'slow' ELSE 'normal' END AS outcome,
         created_at, LEAD(created_at) OVER (PARTITION BY user_id ORDER BY created_at, past_order_id) AS next_at
  FROM past_orders
), days AS (
  SELECT outcome, next_at IS NOT NULL AS returned,
         epoch(COALESCE(next_at, (SELECT MAX(created_at) FROM past_orders)) - created_at)::BIGINT // 86400 AS day
  FROM waits
), counted AS (
  SELECT d.outcome, d.day,
         (SELECT COUNT(*) FROM days o WHERE o.outcome = d.outcome AND o.day >= d.day) AS at_risk, COUNT(*) AS returns
  FROM days d WHERE returned GROUP BY d.outcome, d.day
)
SELECT outcome, day::INT AS day, at_risk, returns,
       PRODUCT(1 - returns::DOUBLE / at_risk) OVER (PARTITION BY outcome ORDER BY day) AS not_returned
FROM counted
