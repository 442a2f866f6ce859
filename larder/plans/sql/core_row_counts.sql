-- Rows held by each of the seven core tables, repeated rows included.
SELECT 'app_users' AS table_name, COUNT(*) AS row_count FROM app_users
UNION ALL SELECT 'couriers', COUNT(*) FROM couriers
UNION ALL SELECT 'shops', COUNT(*) FROM shops
UNION ALL SELECT 'catalog', COUNT(*) FROM catalog
UNION ALL SELECT 'order_headers', COUNT(*) FROM order_headers
UNION ALL SELECT 'courier_assignments', COUNT(*) FROM courier_assignments
UNION ALL SELECT 'order_lines', COUNT(*) FROM order_lines
