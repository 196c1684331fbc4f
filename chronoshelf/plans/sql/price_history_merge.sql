WITH calls AS (
    SELECT DISTINCT seq, name, price, changed_at AS t
    FROM price_changes c
    WHERE NOT EXISTS (
        SELECT 1 FROM price_history h
        WHERE h.name = c.name AND h.end_dt = TIMESTAMP '2999-12-31 23:59:59'
          AND h.start_dt > c.changed_at + INTERVAL 1 SECOND)
), versions AS (
    SELECT name, price, start_dt,
           coalesce((SELECT min(t) FROM calls c
                     WHERE c.name = h.name AND h.end_dt = TIMESTAMP '2999-12-31 23:59:59'),
                    end_dt) AS end_dt
    FROM price_history h
    UNION ALL
    SELECT name, price, t + INTERVAL 1 SECOND,
           coalesce(CASE WHEN name IS NOT NULL
                         THEN lead(t) OVER (PARTITION BY name ORDER BY t, seq) END,
                    TIMESTAMP '2999-12-31 23:59:59')
    FROM calls
)
SELECT name, price, start_dt::VARCHAR AS start_dt, end_dt::VARCHAR AS end_dt FROM versions
