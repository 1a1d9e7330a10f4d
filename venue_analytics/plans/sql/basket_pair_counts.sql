-- basket_pair_counts: expected result over the input tables (DuckDB).
WITH docs AS (SELECT DISTINCT * EXCLUDE (slice_day) FROM sale_docs),
baskets AS (
  SELECT row_number() OVER () AS doc, list_distinct(list_filter([x.product.division FOR x IN products], lambda d: d IS NOT NULL)) AS b
  FROM docs
),
items AS (SELECT doc, unnest(b) AS d FROM baskets),
n AS (SELECT COUNT(*) AS n FROM baskets WHERE len(b) > 0)
SELECT a.d AS division_a, b.d AS division_b, COUNT(*) AS documents, COUNT(*) / (SELECT n FROM n) AS support
FROM items a JOIN items b ON a.doc = b.doc AND a.d < b.d
GROUP BY a.d, b.d
