-- failed_slices: expected result over the input tables (DuckDB).
WITH calls AS (SELECT DISTINCT ON (call_id) * FROM api_calls)
SELECT call_id, club_id, feed, day, status, 'status' AS reason FROM calls WHERE status IS NULL OR status <> 200
UNION ALL
SELECT MAX(call_id), club_id, feed, day, 200, 'empty' FROM calls c
WHERE status = 200 AND feed IN ('sales', 'refunds')
  AND NOT EXISTS (SELECT 1 FROM sale_docs s WHERE c.feed = 'sales' AND s.club_id = c.club_id AND s.slice_day = c.day)
  AND NOT EXISTS (SELECT 1 FROM refund_docs r WHERE c.feed = 'refunds' AND r.club_id = c.club_id AND r.slice_day = c.day)
GROUP BY club_id, feed, day
