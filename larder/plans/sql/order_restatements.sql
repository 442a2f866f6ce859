-- Per order of the feed: the files restating it, those carrying its header, the first and last of each, and whether the core has it.
SELECT f.order_id,
       COUNT(DISTINCT f.src_file) AS files,
       COUNT(DISTINCT CASE WHEN f.user_id IS NOT NULL AND f.store_id IS NOT NULL THEN f.src_file END) AS header_files,
       MIN(f.src_file) AS first_file,
       MAX(f.src_file) AS last_file,
       MAX(CASE WHEN f.user_id IS NOT NULL AND f.store_id IS NOT NULL THEN f.src_file END) AS last_header_file,
       bool_or(h.order_id IS NOT NULL) AS in_core
FROM feed_rows f
LEFT JOIN (SELECT DISTINCT order_id FROM order_headers) h ON h.order_id = f.order_id
WHERE f.order_id IS NOT NULL
GROUP BY f.order_id
