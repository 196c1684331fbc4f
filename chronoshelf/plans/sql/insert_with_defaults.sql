SELECT name, price, start_dt::VARCHAR AS start_dt, end_dt::VARCHAR AS end_dt FROM price_history
UNION ALL
SELECT name, price, (changed_at + INTERVAL 1 SECOND)::VARCHAR, '2999-12-31 23:59:59'
FROM (SELECT DISTINCT * FROM price_changes)
UNION ALL
SELECT title, price, '2025-06-01 00:00:00', '2999-12-31 23:59:59' FROM products
