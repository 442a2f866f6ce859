-- Orders delivered to a city other than their store's, case and white space aside.
WITH cities AS (
  SELECT h.store_id,
         LOWER(TRIM(REGEXP_REPLACE(h.delivery_city, '[\s\p{Z}]+', ' ', 'g'))) AS delivery_city,
         LOWER(TRIM(REGEXP_REPLACE(s.store_city, '[\s\p{Z}]+', ' ', 'g'))) AS store_city
  FROM order_headers h JOIN shops s USING (store_id)
)
SELECT store_id, delivery_city, store_city, COUNT(*) AS orders
FROM cities WHERE delivery_city <> '' AND store_city <> '' AND delivery_city <> store_city
GROUP BY ALL
