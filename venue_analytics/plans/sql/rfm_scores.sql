-- rfm_scores: expected result over the input tables (DuckDB).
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
docs AS (SELECT DISTINCT * EXCLUDE (slice_day) FROM sale_docs),
rdocs AS (SELECT DISTINCT * EXCLUDE (slice_day) FROM refund_docs),
net AS (
  SELECT b.client_id, b.gross - COALESCE(r.refunded, 0) AS net
  FROM (SELECT client_id, SUM(total_amount) AS gross FROM docs WHERE client_id IS NOT NULL GROUP BY ALL) b
  LEFT JOIN (SELECT client_id, SUM(total_amount) AS refunded FROM rdocs WHERE client_id IS NOT NULL GROUP BY ALL) r USING (client_id)
),
base AS (
  SELECT v.id_client AS client_id, CAST(DATE '2026-01-01' - MAX(CAST(v.dt_entry AS DATE)) AS INTEGER) AS recency_days,
         COUNT(*) AS frequency, CAST(COALESCE(ANY_VALUE(n.net), 0) AS DECIMAL(18,2)) AS monetary
  FROM cv v LEFT JOIN net n ON n.client_id = v.id_client GROUP BY v.id_client
),
r AS (SELECT *, row_number() OVER (ORDER BY recency_days DESC, client_id) AS rr,
             row_number() OVER (ORDER BY frequency, client_id) AS fr,
             row_number() OVER (ORDER BY monetary, client_id) AS mr, COUNT(*) OVER () AS n FROM base)
SELECT client_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rr - 1) / n) AS INTEGER) AS r_score, CAST(1 + floor(5 * (fr - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (mr - 1) / n) AS INTEGER) AS m_score FROM r
