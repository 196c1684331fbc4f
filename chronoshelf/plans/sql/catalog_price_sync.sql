WITH latest AS (
    SELECT name, price FROM price_history
    WHERE price IS NOT NULL AND end_dt = TIMESTAMP '2999-12-31 23:59:59'
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY start_dt DESC NULLS LAST, price DESC) = 1
)
SELECT id, category_id, title, p.price AS old_price, coalesce(l.price, p.price) AS price,
       CASE WHEN l.price IS NULL THEN 'no_current'
            WHEN l.price = p.price THEN 'same'
            ELSE 'updated' END AS status
FROM products p LEFT JOIN latest l ON name = title
