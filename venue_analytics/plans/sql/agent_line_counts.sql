-- agent_line_counts: expected result over the input tables (DuckDB).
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
)
SELECT l.club_id, p.agent_name, COUNT(p.division) AS lines
FROM lines l JOIN raw_products p USING (product_id)
WHERE p.agent_inn IS NOT NULL AND p.agent_name IS NOT NULL
GROUP BY l.club_id, p.agent_name
