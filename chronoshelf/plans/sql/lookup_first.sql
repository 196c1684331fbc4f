SELECT seq, r.id, count(k.id) > 0 AS found, min(k.val) AS val
FROM kv_requests r LEFT JOIN kv_rows k ON k.id = r.id
WHERE op = 'select'
GROUP BY seq, r.id
