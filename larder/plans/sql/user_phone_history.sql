-- Type-2 phone versions per user over the feed in feed order; phones compare exactly, NULL only matching NULL.
WITH marked AS (
    SELECT user_id, user_phone, src_file, src_row,
           LAG(user_phone) OVER w AS prev,
           ROW_NUMBER() OVER w AS pos
    FROM feed_rows
    WHERE user_id IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY src_file, src_row)
), versioned AS (
    SELECT *, SUM(CASE WHEN pos = 1 OR prev IS DISTINCT FROM user_phone THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_id ORDER BY src_file, src_row ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
    FROM marked
)
SELECT user_id, CAST(version AS INTEGER) AS version, ANY_VALUE(user_phone) AS user_phone,
       MIN({'f': src_file, 'r': src_row}).f AS first_file, MIN({'f': src_file, 'r': src_row}).r AS first_row,
       MAX({'f': src_file, 'r': src_row}).f AS last_file, MAX({'f': src_file, 'r': src_row}).r AS last_row,
       COUNT(*) AS rows
FROM versioned
GROUP BY user_id, version
