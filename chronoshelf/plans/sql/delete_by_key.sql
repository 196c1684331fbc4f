SELECT id, val FROM kv_rows k
WHERE NOT EXISTS (SELECT 1 FROM kv_requests r WHERE r.op = 'delete' AND r.id = k.id)
