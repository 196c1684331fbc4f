SELECT id, first(val ORDER BY n DESC, val) FILTER (val IS NOT NULL) AS val,
       sum(n)::BIGINT AS row_count, count(val) AS distinct_vals
FROM (SELECT id, val, count(*) AS n FROM kv_rows WHERE id IS NOT NULL GROUP BY ALL)
GROUP BY id
