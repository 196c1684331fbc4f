WITH weighted AS (
    SELECT name, price, first_day::DATE AS month_start,
           epoch_us(least(end_dt, first_day + INTERVAL 1 MONTH))
               - epoch_us(greatest(start_dt, first_day)) AS weight
    FROM (SELECT DISTINCT * FROM price_history WHERE name IS NOT NULL AND price IS NOT NULL)
    JOIN range(TIMESTAMP '2024-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) months(first_day)
        ON start_dt < first_day + INTERVAL 1 MONTH AND end_dt > first_day
)
SELECT name, month_start, sum(weight)::BIGINT AS covered_micros,
       sum(price::HUGEINT * weight) / sum(weight) AS mean_price,
       min(price) AS min_price, max(price) AS max_price
FROM weighted
WHERE weight > 0
GROUP BY name, month_start
