-- What each item sold in each of its price periods; loaded_headers and loaded_lines are the tables after the load.
WITH timed AS (
  SELECT item_id, src_file, src_row, TRUNC(item_price)::BIGINT AS price,
         strptime(regexp_extract(src_file, '\d{4}-\d\d-\d\dT\d\d'), '%Y-%m-%dT%H') AS time
  FROM feed_rows
  WHERE item_id IS NOT NULL AND item_price IS NOT NULL AND NOT isnan(item_price)
    AND regexp_matches(src_file, '\d{4}-\d\d-\d\dT\d\d')
), listed AS (
  SELECT item_id, time, ARG_MAX(price, (encode(src_file), src_row)) AS price FROM timed GROUP BY item_id, time
), changes AS (
  SELECT item_id, time, price, LAG(price) OVER (PARTITION BY item_id ORDER BY time) AS before FROM listed
  QUALIFY before IS DISTINCT FROM price
), periods AS (
  SELECT item_id, CASE WHEN before IS NOT NULL THEN time END AS valid_from, price,
         LEAD(time) OVER (PARTITION BY item_id ORDER BY time) AS valid_until
  FROM changes
  UNION ALL
  SELECT item_id, NULL, item_price, NULL FROM catalog WHERE item_id NOT IN (SELECT item_id FROM listed)
)
SELECT p.item_id, p.valid_from, p.price AS item_price, COUNT(DISTINCT l.order_id) AS orders,
       COALESCE(SUM(GREATEST(l.item_quantity - l.item_canceled_quantity, 0)), 0)::BIGINT AS units
FROM periods p
LEFT JOIN (SELECT * FROM loaded_lines JOIN loaded_headers USING (order_id) WHERE created_at IS NOT NULL) l
  ON l.item_id = p.item_id AND (p.valid_from IS NULL OR l.created_at >= p.valid_from)
 AND (p.valid_until IS NULL OR l.created_at < p.valid_until)
GROUP BY p.item_id, p.valid_from, p.price
