SELECT name, price FROM price_history
WHERE TIMESTAMP '2024-11-07 18:10:48' BETWEEN start_dt AND end_dt
