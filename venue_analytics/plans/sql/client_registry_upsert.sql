-- client_registry_upsert: expected result over the input tables (DuckDB).
WITH rv AS (SELECT r.*, c.time_close FROM raw_visits r JOIN clubs c USING (club_id) WHERE r.slice_day BETWEEN DATE '2025-11-01' AND DATE '2025-12-31'),
flagged AS (SELECT DISTINCT club_id, phone FROM rv
            WHERE lower(surname) LIKE '%тест%' OR lower(surname) LIKE '%test%'),
purged AS (
  SELECT * FROM rv WHERE NOT EXISTS (
    SELECT 1 FROM flagged f WHERE f.club_id = rv.club_id AND f.phone IS NOT DISTINCT FROM rv.phone)
),
named AS (SELECT * FROM purged WHERE surname IS NOT NULL AND name IS NOT NULL),
ovr AS (SELECT club_id, visit_id, arg_max(date_of_arrival, seq) AS arr FROM visit_overrides WHERE false GROUP BY ALL),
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
  FROM good WHERE dt_entry < TIMESTAMP '2026-01-01 00:00:00' AND dt_exit < TIMESTAMP '2026-01-01 02:00:00' AND dt_entry >= TIMESTAMP '2025-10-31 00:00:00'
),
b AS (
  SELECT client_id, surname, name, patronymic, COALESCE(birthday, '') AS birthday, COALESCE(email, '') AS email, sex,
         COALESCE(phone, '') AS phone, dt_entry, visit_id, CAST(try_strptime(split_part(visit_date, ' ', 1), '%d.%m.%Y') AS DATE) AS visit_day
  FROM good WHERE dt_entry < TIMESTAMP '2026-01-01 00:00:00' AND dt_exit < TIMESTAMP '2026-01-01 02:00:00' AND dt_entry >= TIMESTAMP '2025-10-31 00:00:00'
),
latest AS (
  SELECT client_id, arg_max({'s': surname, 'n': name, 'p': patronymic, 'b': birthday, 'e': email, 'x': sex, 'ph': phone}, (dt_entry, visit_id)) AS d,
         MIN(visit_day) AS first_visit FROM b GROUP BY client_id
),
sf AS (SELECT client_id, MIN(first_contact) AS stored_first FROM client_registry GROUP BY ALL)
SELECT * FROM client_registry WHERE client_id NOT IN (SELECT client_id FROM latest)
UNION ALL
SELECT l.client_id, l.d.s, l.d.n, l.d.p, l.d.b, l.d.e, l.d.x, l.d.ph,
       CASE WHEN s.stored_first IS NULL THEN l.first_visit WHEN l.first_visit IS NULL THEN s.stored_first
            ELSE least(s.stored_first, l.first_visit) END
FROM latest l LEFT JOIN sf s USING (client_id)
