SELECT id, val FROM kv_rows UNION ALL SELECT 20, 'x ; y'
