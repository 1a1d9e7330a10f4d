-- payment_mix_daily: expected result over the input tables (DuckDB).
WITH docs AS (SELECT DISTINCT * EXCLUDE (slice_day) FROM sale_docs),
pays AS (SELECT club_id, unnest(payments) AS p FROM docs)
SELECT club_id, CAST(try_cast(regexp_replace(p.datetime, '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) AS DATE) AS day,
       lower(regexp_replace(p.type, '^\s+|\s+$', '', 'g')) AS method,
       COUNT(*) AS payments, CAST(SUM(p.payment_amount) AS DECIMAL(18,2)) AS amount
FROM pays GROUP BY ALL
