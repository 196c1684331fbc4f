WITH calls AS (
    SELECT DISTINCT seq, op, id, left(val, 10) AS val, requested_at,
           coalesce(length(rtrim(val, ' ')) <= 10, true) AS fits
    FROM kv_requests
)
SELECT id, val FROM kv_rows
UNION ALL
SELECT id, val FROM calls WHERE op = 'insert' AND fits
