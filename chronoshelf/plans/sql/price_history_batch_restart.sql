SELECT seq, name, price, (changed_at + INTERVAL 1 SECOND)::VARCHAR AS start_dt,
       coalesce(CASE WHEN name IS NOT NULL THEN lead(changed_at) OVER chain END,
                TIMESTAMP '2999-12-31 23:59:59')::VARCHAR AS end_dt,
       date_trunc('month', received_at)::DATE AS batch_month
FROM (SELECT DISTINCT * FROM price_changes)
WINDOW chain AS (PARTITION BY name ORDER BY changed_at, seq)
