-- tenant_division: expected result over the input tables (DuckDB).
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
)
SELECT club_id, rule_order, pattern, arg_min(division, (dt, sale_id, division)) AS division
FROM (SELECT l.club_id, l.dt, l.sale_id, p.division, h.rule_order, h.pattern
      FROM lines l JOIN products p USING (product_id) JOIN rule_hits h ON h.division = p.division)
GROUP BY club_id, rule_order, pattern
