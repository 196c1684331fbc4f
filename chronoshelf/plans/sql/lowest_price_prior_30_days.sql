WITH priced AS (
    SELECT DISTINCT * FROM price_changes WHERE name IS NOT NULL AND price > 0
), recent AS (
    SELECT *, min(price) OVER (
               PARTITION BY name ORDER BY changed_at
               RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS low
    FROM priced
), settled AS (
    SELECT name, changed_at, arg_max(price, seq) AS price FROM priced GROUP BY name, changed_at
)
SELECT seq, r.price, least(low, s.price) AS prior_low, (r.price < prior_low) IS TRUE AS real_cut
FROM recent r
ASOF LEFT JOIN settled s ON r.name = s.name AND r.changed_at - INTERVAL 30 DAYS > s.changed_at
