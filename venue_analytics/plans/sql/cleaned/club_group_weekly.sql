-- club_group_weekly: expected result over the cleaned visits (DuckDB).
WITH members AS (SELECT g AS club_group, club_id FROM clubs, (SELECT unnest(['аквапарк', 'термы', 'фитнес', 'spa']) AS g)
                 WHERE contains(lower(club_name), g)),
stays AS (SELECT club_group, v.* FROM (SELECT DISTINCT id_club, id_client, dt_entry, dt_exit, duration FROM clean_visit_history) v
          JOIN members ON club_id = id_club),
attended AS (SELECT club_group, CAST(date_trunc('week', dt_entry) AS DATE) AS week, count(*) AS visits,
                    count(DISTINCT id_client) AS clients, sum(duration) AS minutes FROM stays GROUP BY ALL),
arrived AS (SELECT club_group, week, count(*) AS new_clients
            FROM (SELECT club_group, id_client, CAST(date_trunc('week', min(dt_entry)) AS DATE) AS week FROM stays GROUP BY club_group, id_client)
            GROUP BY ALL),
paid AS (SELECT club_group, CAST(date_trunc('week', try_cast(regexp_replace(datetime, '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP)) AS DATE) AS week,
                sum(total_amount) AS gross
         FROM (SELECT DISTINCT * EXCLUDE (slice_day) FROM sale_docs) JOIN members USING (club_id) GROUP BY ALL),
returned AS (SELECT club_group, CAST(date_trunc('week', try_cast(regexp_replace(datetime, '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP)) AS DATE) AS week,
                    sum(total_amount) AS refunded
             FROM (SELECT DISTINCT * EXCLUDE (slice_day) FROM refund_docs) JOIN members USING (club_id) GROUP BY ALL)
SELECT club_group, week, coalesce(visits, 0) AS visits, coalesce(clients, 0) AS clients, coalesce(new_clients, 0) AS new_clients,
       CAST(floor(coalesce(minutes, 0) / 60.0) AS BIGINT) AS hours, coalesce(gross, 0) AS gross, coalesce(refunded, 0) AS refunded,
       coalesce(gross, 0) - coalesce(refunded, 0) AS net,
       CASE WHEN visits > 0 THEN CAST(coalesce(gross, 0) - coalesce(refunded, 0) AS DOUBLE) / visits END AS avg_bill
FROM attended FULL JOIN arrived USING (club_group, week) FULL JOIN paid USING (club_group, week) FULL JOIN returned USING (club_group, week)
WHERE week IS NOT NULL
