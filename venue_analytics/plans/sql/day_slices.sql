-- day_slices: expected result over the input tables (DuckDB).
SELECT c.club_id, CAST(d AS DATE) AS day,
       CAST(d AS TIMESTAMP) - INTERVAL 3 HOUR AS window_start, CAST(d AS TIMESTAMP) + INTERVAL 21 HOUR AS window_end
FROM clubs c, generate_series(CAST(c.dt_open AS TIMESTAMP), TIMESTAMP '2025-12-31', INTERVAL 1 DAY) g(d)
WHERE c.dt_open <= DATE '2025-12-31'
