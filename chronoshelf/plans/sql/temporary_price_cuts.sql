WITH priced AS (
    SELECT DISTINCT * FROM price_changes WHERE name IS NOT NULL AND price > 0
), moves AS (
    SELECT * FROM priced
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY name ORDER BY changed_at, seq)
)
SELECT seq, name, lag(price) OVER chain AS regular_price, price AS cut_price,
       changed_at AS cut_at, lead(changed_at) OVER chain AS restored_at
FROM moves
WINDOW chain AS (PARTITION BY name ORDER BY changed_at, seq)
QUALIFY price::BIGINT * 10 <= regular_price::BIGINT * 9
    AND lead(price) OVER chain >= regular_price
    AND restored_at <= changed_at + INTERVAL 720 HOURS
