-- Minutes from delivery start to the earliest hand-over per delivery city; percentiles by nearest rank.
WITH finished AS (
    SELECT order_id, MIN(delivered_at) AS done FROM courier_assignments WHERE delivered_at IS NOT NULL GROUP BY order_id
), minutes AS (
    SELECT h.delivery_city AS city, date_diff('microsecond', h.delivery_started_at, f.done) / 60000000.0 AS m
    FROM order_headers h JOIN finished f ON f.order_id = h.order_id
    WHERE h.delivery_started_at IS NOT NULL
), per_city AS (
    SELECT city,
           list_sort(list(m) FILTER (WHERE m >= 0)) AS v,
           AVG(m) FILTER (WHERE m >= 0) AS mean_minutes,
           COUNT(*) FILTER (WHERE m < 0) AS negative_durations
    FROM minutes GROUP BY city
)
SELECT city,
       len(v) AS deliveries,
       mean_minutes,
       CASE WHEN len(v) > 0 THEN v[GREATEST(1, CAST(ceil(0.5 * len(v)) AS BIGINT))] END AS p50_minutes,
       CASE WHEN len(v) > 0 THEN v[GREATEST(1, CAST(ceil(0.9 * len(v)) AS BIGINT))] END AS p90_minutes,
       negative_durations
FROM per_city
