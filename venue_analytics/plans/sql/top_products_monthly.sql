-- top_products_monthly: expected result over the input tables (DuckDB).
WITH docs AS (SELECT DISTINCT * EXCLUDE (slice_day) FROM sale_docs),
rev AS (
  SELECT club_id, date_trunc('month', try_cast(regexp_replace(datetime, '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP))::DATE AS month, l.product.product_id AS product_id,
         CAST(SUM(l.total) AS DECIMAL(18,2)) AS revenue
  FROM (SELECT club_id, datetime, unnest(products) AS l FROM docs) GROUP BY ALL
)
SELECT club_id, month, rank, product_id, revenue FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY club_id, month ORDER BY revenue DESC, product_id) AS INTEGER) AS rank FROM rev)
WHERE rank <= 5
