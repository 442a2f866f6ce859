-- Type-2 price versions per item over the feed in feed order (binary file name, then row); a returning price starts a new version.
WITH priced AS (
    SELECT item_id, src_file, src_row,
           CASE WHEN item_price IS NULL OR isnan(item_price) THEN 0 ELSE CAST(trunc(item_price) AS BIGINT) END AS price
    FROM feed_rows
    WHERE item_id IS NOT NULL
), marked AS (
    SELECT *, LAG(price) OVER (PARTITION BY item_id ORDER BY src_file, src_row) AS prev FROM priced
), versioned AS (
    SELECT *, SUM(CASE WHEN prev IS NULL OR prev <> price THEN 1 ELSE 0 END)
                  OVER (PARTITION BY item_id ORDER BY src_file, src_row ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
    FROM marked
)
SELECT item_id, CAST(version AS INTEGER) AS version, ANY_VALUE(price) AS item_price,
       MIN({'f': src_file, 'r': src_row}).f AS first_file, MIN({'f': src_file, 'r': src_row}).r AS first_row,
       MAX({'f': src_file, 'r': src_row}).f AS last_file, MAX({'f': src_file, 'r': src_row}).r AS last_row,
       COUNT(*) AS rows
FROM versioned
GROUP BY item_id, version
