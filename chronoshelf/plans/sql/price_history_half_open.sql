SELECT name, row_number() OVER (PARTITION BY name ORDER BY start_dt, end_dt, price) AS version_no,
       price, start_dt::VARCHAR AS valid_from,
       if(is_current, NULL, end_dt + INTERVAL 1 SECOND)::VARCHAR AS valid_to, is_current
FROM (SELECT DISTINCT *, end_dt = TIMESTAMP '2999-12-31 23:59:59' AS is_current FROM price_history)
WHERE name IS NOT NULL AND start_dt IS NOT NULL
  AND (is_current OR end_dt + INTERVAL 1 SECOND > start_dt)
