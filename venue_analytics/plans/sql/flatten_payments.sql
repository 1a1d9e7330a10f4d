-- flatten_payments: expected result over the input tables (DuckDB).
WITH pays AS (SELECT sale_id, club_id, unnest(payments) AS p FROM sale_docs)
SELECT sale_id, club_id, p.payment_id AS payment_id, try_cast(regexp_replace(p.datetime, '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) AS dt_payment,
       p.payment_amount AS payment_amount, p.type AS type_payment FROM pays
