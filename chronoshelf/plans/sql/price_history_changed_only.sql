WITH kept AS (
    SELECT * FROM (SELECT DISTINCT * FROM price_changes)
    WINDOW chain AS (PARTITION BY name ORDER BY changed_at, seq)
    QUALIFY name IS NULL OR row_number() OVER chain = 1
         OR price IS DISTINCT FROM lag(price) OVER chain
)
SELECT seq, name, price, (changed_at + INTERVAL 1 SECOND)::VARCHAR AS start_dt,
       coalesce(CASE WHEN name IS NOT NULL THEN lead(changed_at) OVER chain END,
                TIMESTAMP '2999-12-31 23:59:59')::VARCHAR AS end_dt
FROM kept
WINDOW chain AS (PARTITION BY name ORDER BY changed_at, seq)
