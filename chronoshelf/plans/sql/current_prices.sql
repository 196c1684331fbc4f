SELECT name, price FROM price_history WHERE end_dt = TIMESTAMP '2999-12-31 23:59:59'
