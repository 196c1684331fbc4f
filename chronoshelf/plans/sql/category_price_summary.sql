SELECT grouping(category_id) = 1 AS is_total, category_id, count(*) AS product_rows,
       count(price) AS priced_rows, min(price) AS min_price, max(price) AS max_price,
       avg(price) AS mean_price, median(price::DOUBLE) AS median_price
FROM (SELECT DISTINCT * FROM products)
GROUP BY ROLLUP (category_id)
