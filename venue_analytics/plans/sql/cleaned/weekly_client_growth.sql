-- weekly_client_growth: expected result over the cleaned visits (DuckDB).
WITH seen AS (SELECT DISTINCT id_club, id_client, CAST(date_trunc('week', dt_entry) AS DATE) AS week
              FROM clean_visit_history),
calendar AS (SELECT id_club, CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week
             FROM seen GROUP BY id_club),
firsts AS (SELECT id_club, id_client, min(week) AS first_week FROM seen WHERE id_client IS NOT NULL GROUP BY ALL)
SELECT id_club AS club_id, week,
  (SELECT count(*) FROM seen s WHERE s.id_club = c.id_club AND s.week = c.week AND id_client IS NOT NULL) AS active,
  (SELECT count(*) FROM firsts f WHERE f.id_club = c.id_club AND f.first_week = c.week) AS new_clients,
  (SELECT count(*) FROM seen s JOIN firsts f USING (id_club, id_client)
   WHERE s.id_club = c.id_club AND s.week = c.week AND f.first_week < c.week
     AND (s.id_club, s.id_client, s.week - 7) NOT IN (SELECT (id_club, id_client, week) FROM seen WHERE id_client IS NOT NULL)) AS returned,
  (SELECT count(*) FROM seen s WHERE s.id_club = c.id_club AND s.week = c.week - 7 AND id_client IS NOT NULL
     AND (s.id_club, s.id_client, s.week + 7) NOT IN (SELECT (id_club, id_client, week) FROM seen WHERE id_client IS NOT NULL)) AS lost,
  (SELECT count(*) FROM firsts f WHERE f.id_club = c.id_club AND f.first_week <= c.week) AS client_base
FROM calendar c
