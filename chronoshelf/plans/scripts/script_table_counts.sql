-- For each table that a script made: its rows, and how many of them the keyed table already has.
WITH pairs AS (
    SELECT table_name, id, val, count(*) AS copies FROM IDENTIFIER(:script_rows) GROUP BY ALL
),
per_id AS (
    SELECT table_name, pairs.id, sum(copies) AS copies, sum(if(kv.id IS NULL, 0, copies)) AS same
    FROM pairs
    LEFT JOIN (SELECT DISTINCT id, val FROM IDENTIFIER(:keyed)) AS kv
        ON kv.id = pairs.id AND kv.val <=> pairs.val
    GROUP BY ALL
),
per_table AS (
    SELECT table_name, sum(copies) AS copies, sum(if(kv.id IS NULL, 0, copies)) AS known,
        sum(same) AS same
    FROM per_id
    LEFT JOIN (SELECT DISTINCT id FROM IDENTIFIER(:keyed)) AS kv ON kv.id = per_id.id
    GROUP BY ALL
)
SELECT table_name, coalesce(copies, 0) AS row_count, coalesce(known, 0) AS known_rows,
    coalesce(same, 0) AS same_rows
FROM IDENTIFIER(:script_tables)
LEFT JOIN per_table USING (table_name)
