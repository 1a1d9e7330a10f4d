-- bill_line_mismatch: expected result over the input tables (DuckDB).
WITH docs AS (SELECT DISTINCT * EXCLUDE (slice_day) FROM sale_docs)
SELECT club_id, sale_id, total_amount, lines_total, n_lines FROM (
  SELECT club_id, sale_id, total_amount,
         CAST(COALESCE(list_sum([COALESCE(x.total, 0) FOR x IN products]), 0) AS DECIMAL(18,2)) AS lines_total,
         CAST(len(products) AS BIGINT) AS n_lines FROM docs)
WHERE total_amount IS DISTINCT FROM lines_total
