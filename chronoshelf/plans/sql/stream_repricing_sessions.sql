WITH marked AS (
    SELECT *, (changed_at <= lag(changed_at) OVER chain + INTERVAL 30 MINUTES) IS NOT TRUE AS begins
    FROM (SELECT DISTINCT * FROM price_changes WHERE name IS NOT NULL)
    WINDOW chain AS (PARTITION BY name ORDER BY changed_at, seq)
), numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY name ORDER BY changed_at, seq) AS burst
    FROM marked
)
SELECT name, min(changed_at) AS first_at, max(changed_at) AS last_at, count(*) AS changes,
       min(price) AS low_price, max(price) AS high_price
FROM numbered
GROUP BY name, burst
HAVING count(*) > 1
