-- sales_by_hour: expected result over the input tables (DuckDB).
WITH docs AS (SELECT DISTINCT * EXCLUDE (slice_day) FROM sale_docs)
SELECT club_id, CAST(isodow(try_cast(regexp_replace(datetime, '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP)) AS INTEGER) AS weekday, CAST(hour(try_cast(regexp_replace(datetime, '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP)) AS INTEGER) AS hour,
       COUNT(*) AS documents, CAST(SUM(total_amount) AS DECIMAL(18,2)) AS amount
FROM docs GROUP BY ALL
