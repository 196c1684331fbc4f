WITH calls AS (
    SELECT DISTINCT seq, op, id, left(val, 10) AS val, requested_at,
           coalesce(length(rtrim(val, ' ')) <= 10, true) AS fits
    FROM kv_requests
), eras AS (
    -- An era is the stretch of an id's calls that ends with a delete.
    SELECT *, count(*) FILTER (op = 'delete' AND id IS NOT NULL) OVER earlier AS era
    FROM calls
    WINDOW earlier AS (PARTITION BY id ORDER BY requested_at, seq
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), counted AS (
    SELECT *, if(era = 0, (SELECT count(*) FROM kv_rows k WHERE k.id = e.id), 0) AS at_start,
           count(*) FILTER (op = 'insert' AND fits) OVER earlier AS inserts,
           first_value(if(op IN ('insert', 'get_or_create') AND fits, op, NULL) IGNORE NULLS)
               OVER earlier AS first_append
    FROM eras e
    WINDOW earlier AS (PARTITION BY id, era ORDER BY requested_at, seq
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), replayed AS (
    SELECT *,
           if(id IS NULL, 0, at_start + inserts
                + if(at_start = 0 AND first_append = 'get_or_create', 1, 0)) AS rows_before,
           op = 'insert' OR (op = 'get_or_create' AND rows_before = 0) AS appends
    FROM counted
)
SELECT r.id, r.val, r.seq AS created_seq, r.requested_at AS created_at,
       d.seq AS deleted_seq, d.requested_at AS deleted_at
FROM (SELECT id, val, seq, requested_at, era FROM replayed WHERE appends AND fits
      UNION ALL
      SELECT id, val, NULL, NULL, 0 FROM kv_rows) r
LEFT JOIN (SELECT * FROM eras WHERE op = 'delete') d ON d.id = r.id AND d.era = r.era
