SELECT received_at::DATE AS received_day, sum(copies)::BIGINT AS deliveries, count(*) AS changes,
       count(*) FILTER (name IS NULL OR price IS NULL) AS incomplete,
       count(*) FILTER (name IS NOT NULL AND changed_at < newest) AS out_of_order,
       max(epoch_us(received_at) - epoch_us(changed_at)) AS max_delay_micros
FROM (
    SELECT *, max(changed_at) OVER (PARTITION BY name ORDER BY received_at, seq) AS newest
    FROM (SELECT *, count(*) AS copies FROM price_changes GROUP BY ALL)
)
GROUP BY received_day
