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
), winners AS (
    SELECT * FROM good QUALIFY id IS NULL OR row_id = max(row_id) OVER (PARTITION BY id)
)
SELECT k.id, if(w.id IS NULL, k.val, w.val) AS val,
       if(w.id IS NOT NULL AND w.val IS DISTINCT FROM k.val, 'updated', 'kept') AS effect
FROM kv_rows k LEFT JOIN winners w ON w.id = k.id
UNION ALL
SELECT id, val, 'inserted' FROM winners w
WHERE NOT EXISTS (SELECT 1 FROM kv_rows k WHERE k.id = w.id)
