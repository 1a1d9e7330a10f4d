-- weekly_visit_kpis: expected result over the input tables (DuckDB).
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
hc AS (
  SELECT client_id, surname, name, patronymic AS middle_name, dt_birth, email, sex, phone,
         MIN(CAST(try_strptime(split_part(visit_date, ' ', 1), '%d.%m.%Y') AS DATE)) AS first_contact
  FROM (SELECT club_id, client_id, surname, name, patronymic, COALESCE(birthday, '') AS dt_birth,
               COALESCE(email, '') AS email, sex, COALESCE(phone, '') AS phone, visit_date
        FROM good WHERE patronymic IS NOT NULL AND sex IS NOT NULL)
  GROUP BY club_id, client_id, surname, name, patronymic, dt_birth, email, sex, phone
),
j AS (
  SELECT v.id_club AS club_id, date_trunc('week', v.dt_entry)::DATE AS week, v.duration,
         CASE WHEN lower(v.nomenklature_name) LIKE '%полный день%' THEN 'full'
     WHEN lower(v.nomenklature_name) LIKE '%абонемент%' THEN 'season' ELSE 'hours' END AS type, CAST(v.dt_entry AS DATE) = c.first_contact AS is_first
  FROM cv v JOIN hc c ON c.client_id = v.id_client WHERE v.dt_entry >= TIMESTAMP '2024-08-01'
),
wk AS (
  SELECT club_id, week, COUNT(*) AS rows_, COUNT(*) FILTER (WHERE is_first) AS first_visits,
         SUM(duration) AS m, SUM(duration) FILTER (WHERE type = 'full') AS mf,
         SUM(duration) FILTER (WHERE type = 'hours') AS mh, SUM(duration) FILTER (WHERE type = 'season') AS ms
  FROM j GROUP BY ALL
),
b AS (SELECT *, CASE WHEN first_visits > 0 THEN SUM(first_visits) OVER (PARTITION BY club_id ORDER BY week ROWS UNBOUNDED PRECEDING) ELSE 0 END AS client_base,
             lag(first_visits) OVER (PARTITION BY club_id ORDER BY week) AS pf FROM wk),
b2 AS (SELECT *, lag(client_base) OVER (PARTITION BY club_id ORDER BY week) AS pb FROM b)
SELECT club_id, week, CASE WHEN first_visits > 0 THEN rows_ ELSE 0 END AS visits, first_visits, client_base,
       CASE WHEN pb IS NOT NULL AND first_visits > 0 AND pf > 0 THEN client_base - pb ELSE 0 END AS client_growth,
       CAST(floor(m / 60) AS BIGINT) AS hours_total, CAST(COALESCE(floor(mf / 60), 0) AS BIGINT) AS hours_full,
       CAST(COALESCE(floor(mh / 60), 0) AS BIGINT) AS hours_hourly, CAST(COALESCE(floor(ms / 60), 0) AS BIGINT) AS hours_season
FROM b2
