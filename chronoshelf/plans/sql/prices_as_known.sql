WITH effective AS (
    SELECT * FROM price_changes
    WHERE name IS NOT NULL AND changed_at + INTERVAL 1 SECOND <= TIMESTAMP '2025-03-01'
), eventual AS (
    SELECT * FROM effective
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY changed_at DESC, seq DESC) = 1
), known AS (
    SELECT * FROM effective WHERE received_at <= TIMESTAMP '2025-03-01'
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY changed_at DESC, seq DESC) = 1
)
SELECT name, k.seq AS known_seq, k.price AS known_price, e.seq AS final_seq, e.price AS final_price,
       k.seq IS NULL OR k.price IS DISTINCT FROM e.price AS restated
FROM eventual e LEFT JOIN known k USING (name)
