-- payment_reconciliation: expected result over the input tables (DuckDB).
WITH docs AS (SELECT DISTINCT * EXCLUDE (slice_day) FROM sale_docs)
SELECT club_id, sale_id, total_amount, paid, CAST(paid - total_amount AS DECIMAL(18,2)) AS difference, n_payments FROM (
  SELECT club_id, sale_id, total_amount,
         CAST(COALESCE(list_sum([COALESCE(x.payment_amount, 0) FOR x IN payments]), 0) AS DECIMAL(18,2)) AS paid,
         CAST(len(payments) AS BIGINT) AS n_payments FROM docs)
WHERE paid IS DISTINCT FROM total_amount
