-- slices_to_retry: expected result over the input tables (DuckDB).
WITH exp AS (
  SELECT c.club_id, f.feed, CAST(d AS DATE) AS day
  FROM clubs c, (VALUES ('visits'), ('sales'), ('refunds')) f(feed),
       generate_series(CAST(greatest(c.dt_open, DATE '2024-01-01') AS TIMESTAMP), TIMESTAMP '2025-12-31', INTERVAL 1 DAY) g(d)
),
st AS (
  SELECT club_id, feed, day, COUNT(DISTINCT call_id) AS attempts, bool_or(status = 200) AS ok,
         arg_max({'s': status}, (fetched_at, call_id)).s AS last_status
  FROM api_calls GROUP BY ALL
)
SELECT e.club_id, e.feed, e.day, COALESCE(s.attempts, 0) AS attempts, s.last_status
FROM exp e LEFT JOIN st s USING (club_id, feed, day)
WHERE s.ok IS NULL OR NOT s.ok
