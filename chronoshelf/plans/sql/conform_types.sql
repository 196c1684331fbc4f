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
)
SELECT * FROM converted
