-- daily_refunds: expected result over the input tables (DuckDB).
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
rule_hits AS (
  SELECT d.division, r.rule_order, r.pattern, r.category, r.revenue_share
  FROM (SELECT DISTINCT division FROM products WHERE division IS NOT NULL) d
  JOIN tenant_rules r ON regexp_matches(d.division, r.pattern)
),
refund_lines AS (
  SELECT refund_id, sale_id, client_id, try_cast(regexp_replace(datetime, '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) AS dt_refund, total_discount,
         total_amount AS total_payment_amount, club_id, l.product.product_id AS product_id,
         l.count AS count, l.discount AS discount, l.price AS price, l.total AS total_piece
  FROM (SELECT *, unnest(products) AS l FROM refund_docs)
),
last_rule AS (SELECT division, arg_max(category, rule_order) AS rule_category FROM rule_hits GROUP BY division),
refcat AS (
  SELECT r.refund_id, r.sale_id, r.club_id, r.product_id, CAST(r.dt_refund AS DATE) AS refund_date,
         p.division, COALESCE(lr.rule_category, p.division) AS category,
         r.total_payment_amount, r.total_piece
  FROM refund_lines r LEFT JOIN products p USING (product_id)
  LEFT JOIN last_rule lr ON lr.division = p.division
),
dref AS (
  SELECT club_id, category, refund_date, CAST(SUM(total_payment_amount) AS DECIMAL(18,2)) AS amount
  FROM refcat WHERE category IS NOT NULL AND club_id IS NOT NULL
  GROUP BY club_id, category, refund_date
)
SELECT * FROM dref
