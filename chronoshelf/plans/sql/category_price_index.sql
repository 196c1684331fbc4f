WITH month_ends AS (
    SELECT TIMESTAMP '2023-12-01' + to_months(n::INT) - INTERVAL 1 SECOND AS instant
    FROM range(1, 13) months(n)
), categories AS (
    SELECT title AS name, min(category_id) AS category_id
    FROM products WHERE category_id IS NOT NULL GROUP BY title
), priced AS (
    SELECT name, instant::DATE AS month_end,
           first(price ORDER BY start_dt DESC, price DESC) AS price
    FROM price_history JOIN month_ends ON instant BETWEEN start_dt AND end_dt
    WHERE price > 0
    GROUP BY name, month_end
), links AS (
    SELECT category_id, b.month_end, count(*) AS matched, exp(avg(ln(b.price / a.price))) AS link
    FROM priced a
    JOIN priced b ON b.name = a.name AND b.month_end = last_day(a.month_end + 1)
    JOIN categories c ON c.name = a.name
    GROUP BY category_id, b.month_end
)
SELECT *, 100 * product(link) OVER (PARTITION BY category_id ORDER BY month_end) AS price_index
FROM links
