-- club_daily_kpis: expected result over the input tables (DuckDB).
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
raw_products AS (
  SELECT DISTINCT l.product.product_id AS product_id, l.product.division AS division,
         l.product.agent_name AS agent_name, l.product.agent_inn AS agent_inn
  FROM (SELECT unnest(products) AS l FROM sale_docs)
),
products AS (
  SELECT product_id,
         CASE WHEN lower(division) LIKE '%пептид%' THEN 'Пептиды' ELSE division END AS division
  FROM raw_products
),
lines AS (
  SELECT sale_id, try_cast(regexp_replace(datetime, '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) AS dt, club_id, l.product.product_id AS product_id,
         l.count AS cnt, l.discount AS discount, l.price AS price, l.total AS total_piece
  FROM (SELECT sale_id, datetime, club_id, unnest(products) AS l FROM sale_docs)
),
rule_hits AS (
  SELECT d.division, r.rule_order, r.pattern, r.category, r.revenue_share
  FROM (SELECT DISTINCT division FROM products WHERE division IS NOT NULL) d
  JOIN tenant_rules r ON regexp_matches(d.division, r.pattern)
),
tmap AS (SELECT DISTINCT division, category, revenue_share FROM rule_hits),
slc0 AS (
  SELECT l.club_id, l.sale_id, CAST(l.dt AS DATE) AS sale_date, l.dt, l.product_id, p.division,
         l.cnt AS count, l.discount, l.price, l.total_piece AS amount,
         CASE WHEN p.division = 'Бар' THEN 'Кафе'
              WHEN t.category IS NOT NULL THEN t.category ELSE p.division END AS category,
         CAST(COALESCE(t.revenue_share, 100) AS INTEGER) AS revenue_share,
         t.category IS NOT NULL AS matched
  FROM lines l JOIN products p USING (product_id) LEFT JOIN tmap t ON t.division = p.division
),
slc AS (
  SELECT DISTINCT club_id, sale_id, sale_date, dt, product_id, division, count, discount, price,
         amount, category, revenue_share, (matched OR COALESCE(category = 'Кафе', false)) AS is_tenant
  FROM slc0
)
SELECT club_id, date, CAST(SUM(visits) AS BIGINT) AS visits, CAST(SUM(clients) AS BIGINT) AS clients,
       CAST(floor(SUM(minutes) / 60) AS BIGINT) AS hours, CAST(SUM(gross) AS DECIMAL(18,2)) AS gross_sales FROM (
  SELECT id_club AS club_id, CAST(dt_entry AS DATE) AS date, COUNT(*) AS visits, COUNT(DISTINCT id_client) AS clients,
         SUM(duration) AS minutes, 0 AS gross FROM cv GROUP BY ALL
  UNION ALL
  SELECT club_id, sale_date, 0, 0, 0, SUM(amount) FROM slc WHERE club_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL)
GROUP BY club_id, date
