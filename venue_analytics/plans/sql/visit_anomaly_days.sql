-- visit_anomaly_days: expected result over the input tables (DuckDB).
WITH rv AS (SELECT r.*, c.time_close FROM raw_visits r JOIN clubs c USING (club_id)),
flagged AS (SELECT DISTINCT club_id, phone FROM rv
            WHERE lower(surname) LIKE '%тест%' OR lower(surname) LIKE '%test%'),
purged AS (
  SELECT * FROM rv WHERE NOT EXISTS (
    SELECT 1 FROM flagged f WHERE f.club_id = rv.club_id AND f.phone IS NOT DISTINCT FROM rv.phone)
),
named AS (SELECT * FROM purged WHERE surname IS NOT NULL AND name IS NOT NULL),
ovr AS (SELECT club_id, visit_id, arg_max(date_of_arrival, seq) AS arr FROM visit_overrides GROUP BY ALL),
corrected AS (
  SELECT n.* REPLACE (COALESCE(o.arr, n.date_of_arrival) AS date_of_arrival)
  FROM named n LEFT JOIN ovr o USING (club_id, visit_id)
),
flag AS (
  SELECT *, COALESCE(duration_min > 1000 OR duration_min <= 0, false) AS rep,
         CAST(try_strptime(date_of_arrival, '%d.%m.%Y %H:%M:%S') AS DATE) AS arr_day
  FROM corrected
),
flag2 AS (SELECT *, bool_or(rep) OVER (PARTITION BY club_id, visit_id) AS any_rep FROM flag),
repaired AS (
  SELECT * REPLACE (
    CASE WHEN rep THEN strftime(
      CASE WHEN time_close = '00:00' THEN CAST(arr_day + 1 AS TIMESTAMP)
           ELSE try_strptime(strftime(arr_day, '%Y-%m-%d') || ' ' || time_close, '%Y-%m-%d %H:%M') END,
      '%d.%m.%Y %H:%M:%S') ELSE date_of_departure END AS date_of_departure)
  FROM flag2 WHERE rep OR NOT any_rep
),
parsed AS (
  SELECT *, try_strptime(date_of_arrival, '%d.%m.%Y %H:%M:%S') AS dt_entry, try_strptime(date_of_departure, '%d.%m.%Y %H:%M:%S') AS dt_exit FROM repaired
),
good AS (
  SELECT *, CAST(trunc(epoch_us(dt_exit - dt_entry) / 60000000.0) AS BIGINT) AS duration
  FROM parsed WHERE dt_entry IS NOT NULL AND dt_exit IS NOT NULL
),
cv AS (
  SELECT club_id AS id_club, client_id AS id_client, dt_exit, dt_entry, duration, nomenklature_name, nomenklature_id
  FROM good WHERE dt_entry <= TIMESTAMP '2026-01-01 00:00:00'
),
cnt AS (SELECT id_club AS club_id, CAST(dt_entry AS DATE) AS d, COUNT(*) AS c FROM cv GROUP BY ALL),
grid AS (SELECT club_id, CAST(g AS DATE) AS d FROM (SELECT club_id, MIN(d) AS f FROM cnt GROUP BY ALL) b,
         generate_series(CAST(b.f AS TIMESTAMP), CAST((SELECT MAX(d) FROM cnt) AS TIMESTAMP), INTERVAL 1 DAY) t(g)),
full_ AS (SELECT g.club_id, g.d, COALESCE(c.c, 0) AS c FROM grid g LEFT JOIN cnt c USING (club_id, d)),
base AS (SELECT a.club_id, a.d, a.c, COUNT(b.c) AS bn, AVG(b.c) AS m, STDDEV_SAMP(b.c) AS s
         FROM full_ a LEFT JOIN full_ b ON b.club_id = a.club_id AND date_diff('day', b.d, a.d) IN (7,14,21,28,35,42,49,56)
         GROUP BY a.club_id, a.d, a.c)
SELECT club_id, d AS date, c AS visits, m AS baseline_mean, s AS baseline_std, (c - m) / s AS z
FROM base WHERE bn >= 4 AND s > 0 AND abs((c - m) / s) >= 3
