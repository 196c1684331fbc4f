WITH calls AS (
    SELECT DISTINCT seq, op, id, left(val, 10) AS val, requested_at,
           coalesce(length(rtrim(val, ' ')) <= 10, true) AS fits
    FROM kv_requests
)
SELECT id, val, NULL AS created_seq FROM kv_rows
UNION ALL
SELECT id, val, seq FROM calls c
WHERE op = 'get_or_create' AND fits AND NOT EXISTS (SELECT 1 FROM kv_rows k WHERE k.id = c.id)
QUALIFY id IS NULL OR row_number() OVER (PARTITION BY id ORDER BY requested_at, seq) = 1
