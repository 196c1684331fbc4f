WITH versions AS (
    SELECT seq, name, price, changed_at + INTERVAL 1 SECOND AS start_dt,
           lead(changed_at, 1, TIMESTAMP '2999-12-31 23:59:59') OVER chain AS end_dt
    FROM (SELECT DISTINCT * FROM price_changes)
    WINDOW chain AS (PARTITION BY name ORDER BY changed_at, seq)
)
SELECT lookup_id, seq, price
FROM price_lookups l
LEFT JOIN versions v ON v.name = l.name AND asked_at BETWEEN start_dt AND end_dt
