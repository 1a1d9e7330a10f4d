-- sale_line_categories: expected result over the input tables (DuckDB).
WITH raw_products AS (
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
SELECT * FROM slc
