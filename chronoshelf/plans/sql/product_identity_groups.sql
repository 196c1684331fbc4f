WITH RECURSIVE listings AS (
    SELECT DISTINCT id, title FROM products WHERE title <> ''
), reachable(title, other) AS (
    SELECT title, title FROM listings
    UNION
    SELECT r.title, b.title
    FROM reachable r
    JOIN listings a ON a.title = r.other
    JOIN listings b ON b.id = a.id AND a.id <> 0
)
SELECT title, min(other) AS group_title, count(*) AS group_size FROM reachable GROUP BY title
