SELECT DISTINCT * FROM price_changes c
WHERE EXISTS (
    SELECT 1 FROM price_history h
    WHERE h.name = c.name AND h.end_dt = TIMESTAMP '2999-12-31 23:59:59'
      AND h.start_dt > c.changed_at + INTERVAL 1 SECOND)
