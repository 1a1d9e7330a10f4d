-- backfill_raw_visits: expected result over the input tables (DuckDB).
SELECT r.*, c.club_name, c.dt_open, c.region, c.time_open, c.time_close
FROM raw_visits r JOIN clubs c USING (club_id)
WHERE r.slice_day BETWEEN greatest(c.dt_open, DATE '2024-01-01') AND DATE '2025-12-31'
