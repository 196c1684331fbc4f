WITH parts AS (
    SELECT *, regexp_extract(id_text, '^ *([+-]?)(\d+)(?:\.(\d)\d*)? *$',
                             ['sign', 'whole', 'tenth']) AS part
    FROM sheet_rows
), converted AS (
    SELECT row_id,
           try_cast((try_cast(part.whole AS DOUBLE) + (part.tenth >= '5')::INT)
                    * if(part.sign = '-', -1, 1) AS INT)::BIGINT AS id,
           if(length(rtrim(val_text, ' ')) > 10, NULL, left(val_text, 10)) AS val,
           CASE WHEN id IS NULL AND trim(id_text, ' ') <> ''
                THEN if(part.whole <> '', 'out_of_range', 'not_a_number') END AS id_error,
           if(val IS NULL AND val_text IS NOT NULL, 'too_long', NULL) AS val_error
    FROM parts
), good AS (
    SELECT * FROM converted WHERE id_error IS NULL AND val_error IS NULL
)
SELECT coalesce(t.id, s.id) AS id, coalesce(t.val, s.val) AS val,
       coalesce(t.n, 0) AS table_count, coalesce(s.n, 0) AS sheet_count
FROM (SELECT id, val, count(*) AS n FROM kv_rows GROUP BY ALL) t
FULL JOIN (SELECT id, val, count(*) AS n FROM good GROUP BY ALL) s
    ON t.id IS NOT DISTINCT FROM s.id AND t.val IS NOT DISTINCT FROM s.val
WHERE t.n IS DISTINCT FROM s.n
