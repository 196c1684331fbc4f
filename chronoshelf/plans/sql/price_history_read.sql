SELECT name, price, start_dt::VARCHAR AS start_dt, end_dt::VARCHAR AS end_dt FROM price_history
