WITH parsed AS (
    SELECT lookup_id, name,
           CASE WHEN regexp_full_match(at_text, ' *\d{4}-\d\d-\d\d'
                         || '([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)? *')
                     AND trim(at_text) NOT LIKE '0000%'
                THEN try_cast(trim(at_text) AS TIMESTAMP) END AS instant
    FROM price_lookups
)
SELECT lookup_id,
       CASE WHEN instant IS NULL THEN 'bad_instant'
            WHEN h.name IS NULL THEN 'no_version'
            ELSE 'priced' END AS status,
       price
FROM parsed p
LEFT JOIN price_history h ON h.name = p.name AND instant BETWEEN start_dt AND end_dt
