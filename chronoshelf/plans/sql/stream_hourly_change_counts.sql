SELECT date_trunc('hour', changed_at) AS hour_start, count(*) AS changes,
       count(DISTINCT name) AS distinct_names,
       count(*) FILTER (price IS NULL OR price <= 0) AS bad_prices
FROM (SELECT DISTINCT * FROM price_changes)
GROUP BY hour_start
