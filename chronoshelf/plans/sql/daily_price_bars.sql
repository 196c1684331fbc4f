SELECT name, changed_at::DATE AS change_day, first(price ORDER BY changed_at, seq) AS first_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY changed_at, seq) AS last_price, count(DISTINCT seq) AS changes
FROM price_changes
WHERE name IS NOT NULL AND price IS NOT NULL
GROUP BY name, change_day
