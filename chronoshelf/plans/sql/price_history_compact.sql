WITH different AS (
    SELECT DISTINCT *, name IS NOT NULL AND start_dt IS NOT NULL AND end_dt IS NOT NULL AS whole
    FROM price_history
), marked AS (
    SELECT *, row_number() OVER chain AS n,
           (start_dt = lag(end_dt) OVER chain + INTERVAL 1 SECOND
            AND price IS NOT DISTINCT FROM lag(price) OVER chain) IS NOT TRUE AS begins
    FROM different WHERE whole
    WINDOW chain AS (PARTITION BY name ORDER BY start_dt, end_dt, price)
)
SELECT name, price, arg_min(start_dt, n)::VARCHAR AS start_dt,
       arg_max(end_dt, n)::VARCHAR AS end_dt, count(*) AS versions
FROM (SELECT *, sum(begins::INT) OVER (PARTITION BY name ORDER BY n) AS run FROM marked)
GROUP BY name, price, run
UNION ALL
SELECT name, price, start_dt::VARCHAR, end_dt::VARCHAR, 1 FROM different WHERE NOT whole
