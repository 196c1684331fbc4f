WITH late AS (
    SELECT DISTINCT * FROM price_changes c
    WHERE EXISTS (
        SELECT 1 FROM price_history h
        WHERE h.name = c.name AND h.end_dt = TIMESTAMP '2999-12-31 23:59:59'
          AND h.start_dt > c.changed_at + INTERVAL 1 SECOND)
), versions AS (
    SELECT *, NULL AS seq, false AS added FROM price_history
    UNION ALL
    SELECT name, price, changed_at + INTERVAL 1 SECOND, NULL, seq, true FROM late
)
SELECT name, price, v.start_dt::VARCHAR AS start_dt,
       CASE WHEN v.start_dt IS NOT NULL AND name IN (SELECT name FROM late)
            THEN coalesce(lead(v.start_dt) OVER chain - INTERVAL 1 SECOND,
                          TIMESTAMP '2999-12-31 23:59:59')
            ELSE v.end_dt END::VARCHAR AS end_dt,
       added
FROM versions v
WINDOW chain AS (PARTITION BY name ORDER BY v.start_dt, added, seq, v.end_dt, price)
