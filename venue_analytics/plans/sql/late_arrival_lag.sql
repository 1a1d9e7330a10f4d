-- late_arrival_lag: expected result over the input tables (DuckDB).
WITH ev AS (
  SELECT club_id, 'visits' AS feed, slice_day, CAST(try_strptime(date_of_arrival, '%d.%m.%Y %H:%M:%S') AS DATE) AS d FROM raw_visits
  UNION ALL SELECT club_id, 'sales', slice_day, CAST(try_cast(regexp_replace(datetime, '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) AS DATE) FROM sale_docs
  UNION ALL SELECT club_id, 'refunds', slice_day, CAST(try_cast(regexp_replace(datetime, '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) AS DATE) FROM refund_docs WHERE club_id IS NOT NULL
)
SELECT club_id, feed, CAST(slice_day - d AS INTEGER) AS lag_days, COUNT(*) AS n_rows FROM ev WHERE d IS NOT NULL GROUP BY ALL
