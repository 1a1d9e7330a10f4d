-- visit_spend: expected result over the cleaned visits and the sale documents (DuckDB).
WITH v AS (
  SELECT *, CASE WHEN lower(nomenklature_name) LIKE '%полный день%' THEN 'full'
                 WHEN lower(nomenklature_name) LIKE '%абонемент%' THEN 'season' ELSE 'hours' END AS visit_type
  FROM (SELECT DISTINCT * FROM clean_visit_history)
),
r AS (
  SELECT row_number() OVER () AS n, club_id, client_id, total_amount,
         TRY_CAST(replace(left(datetime, 19), 'T', ' ') AS TIMESTAMP) AS time
  FROM (SELECT DISTINCT * EXCLUDE (slice_day) FROM sale_docs) WHERE client_id IS NOT NULL
),
placed AS (
  SELECT r.*, v.dt_entry, COALESCE(v.visit_type, 'none') AS visit_type
  FROM r LEFT JOIN v ON v.id_club = r.club_id AND v.id_client = r.client_id AND r.time BETWEEN v.dt_entry AND v.dt_exit
  QUALIFY row_number() OVER (PARTITION BY n ORDER BY v.dt_entry DESC, v.dt_exit DESC, v.visit_type) = 1
),
parts AS (
  SELECT club_id, date_trunc('month', COALESCE(dt_entry, time)) AS month, visit_type, 0 AS visits, 1 AS receipts, total_amount AS spend
  FROM placed
  UNION ALL
  SELECT id_club, date_trunc('month', dt_entry), visit_type, 1, 0, 0 FROM v
)
SELECT club_id, CAST(month AS DATE) AS month, visit_type, sum(visits) AS visits, sum(receipts) AS receipts,
       COALESCE(sum(spend), 0) AS spend, CAST(COALESCE(sum(spend), 0) AS DOUBLE) / nullif(sum(visits), 0) AS avg_spend
FROM parts GROUP BY ALL
