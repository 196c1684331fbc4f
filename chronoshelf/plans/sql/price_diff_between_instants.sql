WITH a AS (
    SELECT name, price FROM price_history
    WHERE name IS NOT NULL AND TIMESTAMP '2024-06-30 23:59:59' BETWEEN start_dt AND end_dt
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY start_dt DESC, price DESC NULLS LAST) = 1
), b AS (
    SELECT name, price FROM price_history
    WHERE name IS NOT NULL AND TIMESTAMP '2024-11-07 18:10:48' BETWEEN start_dt AND end_dt
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY start_dt DESC, price DESC NULLS LAST) = 1
)
SELECT coalesce(a.name, b.name) AS name,
       CASE WHEN a.name IS NULL THEN 'added'
            WHEN b.name IS NULL THEN 'removed'
            ELSE 'repriced' END AS change_kind,
       a.price AS old_price, b.price AS new_price
FROM a FULL JOIN b ON a.name = b.name
WHERE a.name IS NULL OR b.name IS NULL OR a.price IS DISTINCT FROM b.price
