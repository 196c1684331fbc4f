SELECT l_partkey, l_suppkey, l_discount, l_tax,
       (l_shipdate + INTERVAL 1 SECOND)::VARCHAR AS start_dt,
       coalesce(CASE WHEN l_partkey IS NOT NULL AND l_suppkey IS NOT NULL
                     THEN lead(l_shipdate) OVER chain END,
                TIMESTAMP '2999-12-31 23:59:59')::VARCHAR AS end_dt
FROM lineitem
WHERE l_shipdate IS NOT NULL
WINDOW chain AS (PARTITION BY l_partkey, l_suppkey
                 ORDER BY l_shipdate, l_orderkey, l_linenumber, l_discount, l_tax)
