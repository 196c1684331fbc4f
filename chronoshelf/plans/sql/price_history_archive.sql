SELECT name, price, start_dt::VARCHAR AS start_dt, end_dt::VARCHAR AS end_dt,
       if(moved, 'archive', 'live') AS tier,
       if(moved, date_trunc('month', h.end_dt)::DATE, NULL) AS archive_month
FROM (SELECT *, end_dt < TIMESTAMP '2024-07-01' AS moved FROM price_history) h
