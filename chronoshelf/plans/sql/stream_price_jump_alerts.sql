SELECT DISTINCT seq, name, price, list_price, if(price > list_price, 'up', 'down') AS direction
FROM price_changes
JOIN (SELECT title, max(price) AS list_price FROM products WHERE price > 0 GROUP BY title)
    ON title = name
WHERE price >= 2 * list_price::BIGINT OR 2 * price::BIGINT <= list_price
