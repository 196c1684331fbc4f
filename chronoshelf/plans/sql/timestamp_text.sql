WITH parsed AS (
    SELECT lookup_id, name,
           CASE WHEN regexp_full_match(at_text, ' *\d{4}-\d\d-\d\d'
                         || '([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)? *')
                     AND trim(at_text) NOT LIKE '0000%'
                THEN try_cast(trim(at_text) AS TIMESTAMP) END AS instant
    FROM price_lookups
)
SELECT lookup_id, instant IS NOT NULL AS is_valid, instant::VARCHAR AS instant_text FROM parsed
