-- client_lifetime_value: expected result over the input tables (DuckDB).
WITH docs AS (SELECT DISTINCT * EXCLUDE (slice_day) FROM sale_docs),
rdocs AS (SELECT DISTINCT * EXCLUDE (slice_day) FROM refund_docs)
SELECT b.client_id, b.documents, CAST(b.gross AS DECIMAL(18,2)) AS gross,
       CAST(COALESCE(r.refunded, 0) AS DECIMAL(18,2)) AS refunded,
       CAST(b.gross - COALESCE(r.refunded, 0) AS DECIMAL(18,2)) AS net, b.first_purchase, b.last_purchase
FROM (SELECT client_id, COUNT(DISTINCT sale_id) AS documents, SUM(total_amount) AS gross,
             MIN(CAST(try_cast(regexp_replace(datetime, '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) AS DATE)) AS first_purchase, MAX(CAST(try_cast(regexp_replace(datetime, '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) AS DATE)) AS last_purchase
      FROM docs WHERE client_id IS NOT NULL GROUP BY client_id) b
LEFT JOIN (SELECT client_id, SUM(total_amount) AS refunded FROM rdocs WHERE client_id IS NOT NULL GROUP BY client_id) r
USING (client_id)
