SELECT name, price, seq, changed_at
FROM price_changes
WHERE name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY name ORDER BY changed_at DESC, seq DESC) = 1
