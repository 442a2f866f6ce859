-- Each courier's deliveries in time order, cut into shifts wherever the gap exceeds two hours.
WITH gaps AS (
    SELECT driver_id, delivered_at,
           LAG(delivered_at) OVER (PARTITION BY driver_id ORDER BY delivered_at) AS prev
    FROM courier_assignments
    WHERE delivered_at IS NOT NULL
), shifts AS (
    SELECT driver_id, delivered_at,
           SUM(CASE WHEN prev IS NULL OR delivered_at - prev > INTERVAL 2 HOUR THEN 1 ELSE 0 END)
               OVER (PARTITION BY driver_id ORDER BY delivered_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS shift_no
    FROM gaps
)
SELECT driver_id, CAST(shift_no AS INTEGER) AS shift_no,
       MIN(delivered_at) AS shift_start, MAX(delivered_at) AS shift_end, COUNT(*) AS deliveries
FROM shifts
GROUP BY 1, 2
