WITH priced AS (
    SELECT DISTINCT * FROM price_changes WHERE name IS NOT NULL AND price > 0
), categories AS (
    SELECT title AS name, min(category_id) AS category_id
    FROM products WHERE category_id IS NOT NULL GROUP BY title
), moves AS (
    SELECT name, first(price ORDER BY changed_at, seq) AS first_price,
           last(price ORDER BY changed_at, seq) AS last_price,
           (last_price - first_price) / first_price AS relative_change
    FROM priced GROUP BY name
)
SELECT category_id, (row_number() OVER ranking)::INT AS place, moves.*
FROM moves JOIN categories USING (name)
WHERE first_price <> last_price
WINDOW ranking AS (PARTITION BY category_id ORDER BY abs(relative_change) DESC, name)
QUALIFY place <= 10
