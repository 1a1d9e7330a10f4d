-- flatten_refunds: expected result over the input tables (DuckDB).
WITH refund_lines AS (
  SELECT refund_id, sale_id, client_id, try_cast(regexp_replace(datetime, '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) AS dt_refund, total_discount,
         total_amount AS total_payment_amount, club_id, l.product.product_id AS product_id,
         l.count AS count, l.discount AS discount, l.price AS price, l.total AS total_piece
  FROM (SELECT *, unnest(products) AS l FROM refund_docs)
)
SELECT * FROM refund_lines
