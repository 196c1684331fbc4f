WITH spellings AS (
    SELECT name,
           trim(regexp_replace(lower(nfc_normalize(name)), '[ \t\n\r\x{A0}]+', ' ', 'g'), ' ')
               AS normal_name,
           count(DISTINCT seq) AS changes
    FROM price_changes WHERE name IS NOT NULL GROUP BY name
)
SELECT *, first_value(name) OVER (PARTITION BY normal_name ORDER BY changes DESC, name) AS main_name
FROM spellings
QUALIFY count(*) OVER (PARTITION BY normal_name) > 1
