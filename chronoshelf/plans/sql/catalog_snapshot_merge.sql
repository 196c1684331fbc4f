WITH listed AS (
    SELECT title AS name, max(price) AS price FROM products WHERE title IS NOT NULL GROUP BY title
), open_rows AS (
    SELECT * FROM price_history WHERE end_dt = TIMESTAMP '2999-12-31 23:59:59'
), differing AS (
    SELECT * FROM listed l
    WHERE (SELECT count(*) FROM open_rows o WHERE o.name = l.name) <> 1
       OR price IS DISTINCT FROM (SELECT max(price) FROM open_rows o WHERE o.name = l.name)
), judged AS (
    SELECT *,
           CASE WHEN name IS NULL OR end_dt IS DISTINCT FROM TIMESTAMP '2999-12-31 23:59:59'
                THEN 'kept'
                WHEN name IN (SELECT name FROM differing) THEN 'closed'
                WHEN name NOT IN (SELECT name FROM listed) THEN 'retired'
                ELSE 'kept' END AS effect
    FROM price_history
)
SELECT name, price, start_dt::VARCHAR AS start_dt,
       if(effect = 'kept', end_dt::VARCHAR, '2024-12-01 00:00:00') AS end_dt, effect
FROM judged
UNION ALL
SELECT name, price, '2024-12-01 00:00:01', '2999-12-31 23:59:59', 'opened' FROM differing
