SELECT name, price, start_dt::VARCHAR AS start_dt,
       if(updated, '2024-12-01 00:00:00', end_dt::VARCHAR) AS end_dt, updated
FROM (
    SELECT *, (end_dt = TIMESTAMP '2999-12-31 23:59:59'
               AND start_dt < TIMESTAMP '2024-06-01') IS TRUE AS updated
    FROM price_history
)
