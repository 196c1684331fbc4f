WITH cells(table_name, column_name, value) AS (
    SELECT 'products', 'id', id::VARCHAR FROM products
    UNION ALL SELECT 'products', 'category_id', category_id::VARCHAR FROM products
    UNION ALL SELECT 'products', 'title', title::VARCHAR FROM products
    UNION ALL SELECT 'products', 'price', price::VARCHAR FROM products
    UNION ALL SELECT 'kv_rows', 'id', id::VARCHAR FROM kv_rows
    UNION ALL SELECT 'kv_rows', 'val', val::VARCHAR FROM kv_rows
    UNION ALL SELECT 'price_history', 'name', name::VARCHAR FROM price_history
    UNION ALL SELECT 'price_history', 'price', price::VARCHAR FROM price_history
    UNION ALL SELECT 'price_history', 'start_dt', start_dt::VARCHAR FROM price_history
    UNION ALL SELECT 'price_history', 'end_dt', end_dt::VARCHAR FROM price_history
)
SELECT table_name, column_name, sum(n)::BIGINT AS row_count,
       sum(if(value IS NULL, n, 0))::BIGINT AS null_count, count(value) AS distinct_count,
       max(if(value IS NULL, 0, n)) AS top_count,
       (max(length(value)) FILTER (column_name IN ('title', 'val', 'name')))::INT AS max_length
FROM (SELECT *, count(*) AS n FROM cells GROUP BY ALL)
GROUP BY table_name, column_name
