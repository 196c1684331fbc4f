SELECT name, price, start_dt::VARCHAR AS start_dt, new_end::VARCHAR AS end_dt,
       new_end IS DISTINCT FROM old_end AS reopened
FROM (
    SELECT name, price, start_dt, end_dt AS old_end,
           if(end_dt > TIMESTAMP '2024-11-07 18:10:48', TIMESTAMP '2999-12-31 23:59:59', end_dt)
               AS new_end
    FROM price_history
    WHERE (start_dt > TIMESTAMP '2024-11-07 18:10:49') IS NOT TRUE
)
