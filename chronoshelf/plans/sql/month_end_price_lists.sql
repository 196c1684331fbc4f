WITH month_ends AS (
    SELECT TIMESTAMP '2024-01-01' + to_months(n::INT) - INTERVAL 1 SECOND AS instant
    FROM range(1, 13) months(n)
)
SELECT instant::DATE AS month_end, name, price
FROM price_history JOIN month_ends ON instant BETWEEN start_dt AND end_dt
