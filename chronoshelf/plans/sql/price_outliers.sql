WITH priced AS (
    SELECT DISTINCT * FROM price_changes WHERE name IS NOT NULL AND price > 0
), typical AS (
    SELECT name, median(price::DOUBLE) AS median_price
    FROM priced GROUP BY name HAVING count(*) >= 5
)
SELECT DISTINCT seq, name, price, median_price, if(price > median_price, 'high', 'low') AS direction
FROM price_changes JOIN typical USING (name)
WHERE price >= 5 * median_price OR price::BIGINT * 5 <= median_price
