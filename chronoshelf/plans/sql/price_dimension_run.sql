WITH calls AS (
    SELECT DISTINCT seq, name, price, received_at AS t FROM price_changes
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
SELECT 'history' AS report, name, price, start_dt::VARCHAR AS start_dt, end_dt::VARCHAR AS end_dt
FROM versions
UNION ALL
SELECT 'as_of', name, price, NULL, NULL
FROM versions WHERE TIMESTAMP '2024-11-07 18:10:48' BETWEEN start_dt AND end_dt
UNION ALL
SELECT 'current', name, price, NULL, NULL
FROM versions WHERE end_dt = TIMESTAMP '2999-12-31 23:59:59'
