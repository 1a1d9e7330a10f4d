-- flatten_sale_lines: expected result over the input tables (DuckDB).
WITH lines AS (
  SELECT sale_id, try_cast(regexp_replace(datetime, '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) AS dt, club_id, l.product.product_id AS product_id,
         l.count AS cnt, l.discount AS discount, l.price AS price, l.total AS total_piece
  FROM (SELECT sale_id, datetime, club_id, unnest(products) AS l FROM sale_docs)
)
SELECT sale_id, dt, club_id, product_id, cnt AS count, discount, price, total_piece FROM lines
