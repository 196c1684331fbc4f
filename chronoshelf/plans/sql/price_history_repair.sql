SELECT name, price, start_dt::VARCHAR AS start_dt, new_end::VARCHAR AS end_dt,
       new_end IS DISTINCT FROM old_end AS repaired
FROM (
    SELECT name, price, start_dt, end_dt AS old_end,
           coalesce(lead(start_dt) OVER chain - INTERVAL 1 SECOND, end_dt,
                    TIMESTAMP '2999-12-31 23:59:59') AS new_end
    FROM (SELECT DISTINCT * FROM price_history WHERE name IS NOT NULL AND start_dt IS NOT NULL)
    WINDOW chain AS (PARTITION BY name ORDER BY start_dt, end_dt, price)
)
