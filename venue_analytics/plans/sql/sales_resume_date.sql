-- sales_resume_date: expected result over the input tables (DuckDB).
WITH pays AS (SELECT unnest(payments) AS p FROM sale_docs)
SELECT * FROM (SELECT COALESCE(CAST(MAX(CAST(try_cast(regexp_replace(p.datetime, '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) AS DATE)) + 1 AS DATE), DATE '2025-06-01') AS resume_day FROM pays)
WHERE resume_day <> DATE '2026-01-10'
